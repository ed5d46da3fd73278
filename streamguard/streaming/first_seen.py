"""Skew-tolerant stream deduplication that keeps the first occurrence of each key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[Column | str], *aggregates: Column
) -> DataFrame:
    """Emit each key once, in its first batch, with `aggregates` over its rows in that batch. Requires update mode.

    `dropDuplicates` would keep an arbitrary row and shuffle all duplicates to one task, whereas an aggregation
    combines them before the shuffle. A key is new when its first and last batch timestamps are equal.
    """
    batch_bounds = F.min("_batch").alias("_first_batch"), F.max("_batch").alias(
        "_last_batch"
    )
    return (
        stream.withColumn("_batch", current_timestamp())
        .groupBy(*keys)
        .agg(*batch_bounds, *aggregates)
        .filter(col("_first_batch") == col("_last_batch"))
        .drop("_first_batch", "_last_batch")
    )
