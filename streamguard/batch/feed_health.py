"""Health checks for the raw feeds: missing and duplicate offsets, arrival delays, and load per trigger interval."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    lag,
    length,
    lit,
    min_by,
    octet_length,
    shiftright,
    size,
    split,
    struct,
    timestamp_seconds,
    trim,
    unix_micros,
    unix_seconds,
)

from streamguard.cluster import checkpoint
from streamguard.functions.time import floor_to_multiple, window_start
from streamguard.operators.ranking import compute_count_quantiles

# Offset ranges are sorted and merged within blocks of 2**20 offsets, then 2**40, then the whole topic partition.
_OFFSET_BLOCK_BITS = (20, 40)


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Report the offset range, duplicate rows and offset gaps of each topic partition.

    Offsets are packed into 64-bit bitmaps before the shuffle. Adjacent ranges are then merged hierarchically,
    so no task sorts a whole partition.
    """
    ranges = _build_offset_bitmaps(messages)
    for bits in _OFFSET_BLOCK_BITS:
        ranges = _merge_offset_ranges(
            ranges.withColumn("block", shiftright("first_offset", bits)),
            "partition_no",
            "block",
        )
    return _merge_offset_ranges(ranges, "partition_no").selectExpr(
        "partition_no",
        "first_offset",
        "last_offset",
        "messages",
        "copies - messages AS repeated_rows",
        "gaps",
        "last_offset - first_offset - messages + 1 AS missing_offsets",
        "longest_gap",
    )


def extract_arrivals(df: DataFrame, payload_col: str) -> DataFrame:
    """Select `arrived_at` and the size of `payload_col` in `bytes`, as input for `profile_trigger_intervals`."""
    payload_size = coalesce(octet_length(payload_col), lit(0))
    return df.select("arrived_at", payload_size.alias("bytes"))


def profile_trigger_intervals(
    arrivals: DataFrame, trigger_seconds: Sequence[int] = (1, 5, 30, 60)
) -> DataFrame:
    """Compute the batch count and the median, p99 and maximum batch size for each `feed` and trigger interval.

    Rows are aggregated once into one-second counts, which are then rolled up into the batches of every interval.
    """
    arrival_second = unix_seconds(window_start("arrived_at", timedelta(seconds=1)))
    keys = ["feed", "trigger_seconds"]
    batches = (
        arrivals.groupBy("feed", arrival_second.alias("second"))
        .agg(count("*").alias("rows"), F.sum("bytes").alias("bytes"))
        .withColumn("trigger_seconds", explode(lit(list(trigger_seconds))))
        .groupBy(
            *keys,
            floor_to_multiple(col("second"), col("trigger_seconds")).alias("start")
        )
        .agg(F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes"))
    )
    batches = checkpoint(batches)
    quantiles = compute_count_quantiles(
        batches, keys, "rows", {"median_rows": 500, "p99_rows": 990}
    )
    peaks = batches.groupBy(*keys).agg(
        F.max("rows").alias("max_rows"),
        timestamp_seconds(min_by("start", struct(-col("rows"), "start"))).alias(
            "peak_at"
        ),
        F.max("bytes").alias("max_bytes"),
    )
    return quantiles.withColumnRenamed("total", "batches").join(peaks, keys)


def profile_arrival_delays(
    df: DataFrame,
    event_time_col: str,
    delay_seconds: Sequence[int] = (0, 5, 30, 60, 300, 900, 3600, 86400),
) -> DataFrame:
    """For each delay threshold, compute the count and share of rows whose arrival lags their event time by more.

    Rows with a null event time are ignored. If no other rows remain, the result is empty.
    """
    delay_micros = unix_micros("arrived_at") - unix_micros(event_time_col)
    late_counts = (
        struct(
            lit(seconds).alias("delay_seconds"),
            count_if(delay_micros > seconds * 10**6).alias("later_rows"),
        )
        for seconds in delay_seconds
    )
    return (
        df.agg(
            count(event_time_col).alias("total"), array(*late_counts).alias("counts")
        )
        .filter(col("total") > 0)
        .select("total", inline("counts"))
        .selectExpr("delay_seconds", "later_rows", "later_rows / total AS later_share")
    )


def _build_offset_bitmaps(messages: DataFrame) -> DataFrame:
    """Build one range per block of 64 offsets. Its gaps are the runs of zeros between the set bits of its bitmap."""
    bitmaps = messages.groupBy("partition_no", shiftright("offset_no", 6)).agg(
        F.min("offset_no").alias("first_offset"),
        F.max("offset_no").alias("last_offset"),
        count("*").alias("copies"),
        expr("bit_or(shiftleft(1L, int(offset_no & 63)))").alias("present"),
    )
    gaps = array_remove(split(trim(F.bin("present"), lit("0")), "1"), "")
    return bitmaps.withColumns(
        {
            "messages": bit_count("present"),
            "gaps": size(gaps),
            "longest_gap": length(array_max(gaps)),
        }
    )


def _merge_offset_ranges(ranges: DataFrame, *keys: str) -> DataFrame:
    gap_size = (
        col("first_offset")
        - lag("last_offset").over(Window.partitionBy(*keys).orderBy("first_offset"))
        - 1
    )
    return (
        ranges.withColumn("absent_before", gap_size)
        .groupBy(*keys)
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum("copies").alias("copies"),
            F.sum("messages").alias("messages"),
            (F.sum("gaps") + count_if(col("absent_before") > 0)).alias("gaps"),
            F.max(greatest("longest_gap", "absent_before", lit(0))).alias(
                "longest_gap"
            ),
        )
    )
