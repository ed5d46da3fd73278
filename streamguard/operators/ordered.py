"""Order-dependent operations per key that avoid sorting all of a key's rows in one task.

The sort range is split into slices. One window runs within each slice, and a second over the per-slice aggregates.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, struct, unix_micros

from streamguard.functions.time import floor_to_multiple, to_micros, window_start

AggregateFunction = Callable[[str], Column]

# A slice holds at most ten million distinct timestamps, and a day has 8640 slices.
TIME_SLICE = timedelta(seconds=10)


def running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    agg_func: AggregateFunction,
    slice_expr: Column,
    order_col: str,
) -> DataFrame:
    """Replace `column` with its running aggregate per key; `agg_func` is `F.sum`, `F.max` or `F.min`.

    Rows are ordered by `slice_expr`, which identifies their slice, and then by `order_col`. Nulls sort first, and
    tied rows are included in each other's window frame.
    """
    sliced_df = df.withColumns({"_slice": slice_expr, "_own": lit(True)})
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_agg_df = (
        sliced_df.groupBy(*keys, "_slice")
        .agg(agg_func(column).alias(column))
        .withColumns(
            {column: agg_func(column).over(preceding_slices), "_own": lit(False)}
        )
    )
    running_window = Window.partitionBy(*keys, "_slice").orderBy("_own", order_col)
    return (
        sliced_df.unionByName(prefix_agg_df, allowMissingColumns=True)
        .withColumn(column, agg_func(column).over(running_window))
        .filter("_own")
        .select(*df.columns)
    )


def running_aggregate_by_time(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    agg_func: AggregateFunction,
    time_col: str,
) -> DataFrame:
    """Apply `running_aggregate` in `time_col` order to rows that are already aggregated per key and timestamp."""
    return running_aggregate(
        df, keys, column, agg_func, window_start(time_col, TIME_SLICE), time_col
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Add to each left row the `value_col` of its key's latest right row at or before its `time_col`, or null.

    `right` must have at most one row per key and timestamp. A right row with a null timestamp is valid from the start.
    """
    facts_df = right.select(*keys, time_col, struct(time_col, value_col).alias("_fact"))
    timeline_df = left.withColumn("_probe", lit(True)).unionByName(
        facts_df, allowMissingColumns=True
    )
    filled_df = running_aggregate_by_time(
        timeline_df, keys, "_fact", F.max, time_col
    ).filter("_probe")
    return filled_df.select(*left.columns, col("_fact")[value_col].alias(value_col))


def aggregate_gaps_by_block(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    block_duration: timedelta,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate the gaps between each key's distinct timestamps, per time `block` of `block_duration`.

    The `aggregates` run over one row per timestamp, with its row count in `copies` and the `gap` since the previous
    timestamp in the block. Each block also gets its `first` and `last` timestamp and `gap_before`, the gap since the
    key's previous block. All timestamps and gaps are in microseconds.
    """
    block_window = Window.partitionBy(*keys, "block").orderBy("at")
    key_window = Window.partitionBy(*keys).orderBy("block")
    return (
        df.groupBy(*keys, unix_micros(time_col).alias("at"))
        .agg(count("*").alias("copies"))
        .withColumn("block", floor_to_multiple(col("at"), to_micros(block_duration)))
        .withColumn("gap", col("at") - lag("at").over(block_window))
        .groupBy(*keys, "block")
        .agg(F.min("at").alias("first"), F.max("at").alias("last"), *aggregates)
        .withColumn("gap_before", col("first") - lag("last").over(key_window))
    )
