"""Numeric column helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when


def finite_or_null(value: Column) -> Column:
    """Return the double `value`, or null if it is infinite or NaN."""
    return when(F.abs(value) < float("inf"), value)


def sum_if(condition: Column, column: str) -> Column:
    """Sum `column` over the rows that match `condition`, returning 0 if there are none."""
    return coalesce(F.sum(when(condition, col(column))), lit(0))
