"""Denylist filtering and flagging. Names match exactly; null and duplicate entries have no effect.

The input may be a stream, and the denylist may be any size. See `joins.lookup_join` for details, including `costly`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from streamguard.operators.joins import lookup_join, measure_size


def get_denylisted_names(denylist: DataFrame, column: str = "name") -> DataFrame:
    """Return the denylist's distinct non-null `black_name` values, aliased as `column`."""
    return (
        denylist.select(col("black_name").alias(column))
        .filter(isnotnull(column))
        .distinct()
    )


def union_denylists(first: DataFrame, second: DataFrame) -> DataFrame:
    """Union the names of two denylists."""
    return first.select("black_name").union(second.select("black_name"))


def drop_denylisted(
    df: DataFrame, denylist: DataFrame, column: str = "name", costly: bool = False
) -> DataFrame:
    """Drop the rows whose `column` is on the denylist. Nulls never match, so those rows are kept."""
    return lookup_join(
        df,
        measure_size(denylist.select(col("black_name").alias(column))),
        column,
        "anti",
        costly=costly,
    )


def flag_denylisted(
    df: DataFrame, denylist: DataFrame, column: str = "name", costly: bool = False
) -> DataFrame:
    """Add a `listed` flag indicating whether each row's `column` is on the denylist."""
    flags_df = get_denylisted_names(denylist, column).withColumn("listed", lit(True))
    lookup = measure_size(denylist.select("black_name")).reshaped(flags_df)
    return lookup_join(df, lookup, column, "left", costly=costly).withColumn(
        "listed", isnotnull("listed")
    )
