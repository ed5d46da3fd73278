"""Watermark impact analysis: the accesses dropped and breaches missed by a stream that reads one delivery at a time."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from streamguard.functions.time import floor_to_delivery, shift_timestamp, window_start
from streamguard.operators.joins import lookup_join, materialize
from streamguard.settings import VISITOR_KEYS, RateLimit


def sweep_watermark_delays(
    accesses: DataFrame,
    window_duration: timedelta = RateLimit.window,
    delay_seconds: Sequence[int] = (0, 30, 60, 300, 900),
) -> DataFrame:
    """For each watermark delay, count the accesses dropped as late and the visitor windows affected."""
    late_conditions = {
        f"dropped_{delay}": _is_window_closed(
            "seen_before", window_duration + timedelta(seconds=delay)
        )
        for delay in delay_seconds
    }
    per_window = (
        _with_max_event_times(accesses, window_duration)
        .groupBy(*VISITOR_KEYS, "window_start")
        .agg(
            count("*").alias("accesses"),
            *(
                count_if(is_late).alias(name)
                for name, is_late in late_conditions.items()
            ),
        )
    )
    delay_metrics = (
        struct(
            lit(delay).alias("delay_seconds"),
            coalesce(F.sum(name), lit(0)).alias("dropped"),
            count_if(col(name) > 0).alias("affected_windows"),
            try_divide(F.sum(name), F.sum("accesses")).alias("dropped_share"),
        )
        for delay, name in zip(delay_seconds, late_conditions, strict=True)
    )
    return per_window.agg(array(*delay_metrics).alias("outcomes")).select(
        inline("outcomes")
    )


def find_missed_offenders(
    accesses: DataFrame, rule: RateLimit = RateLimit()
) -> DataFrame:
    """Find breaches that a watermarked stream never emits, because accesses are `late` or the window is still `open`."""
    close_after = rule.window + rule.delay
    reason = when(col("on_time") < rule.limit, "late").when(
        ~_is_window_closed("seen_in_all", close_after), "open"
    )
    return (
        _with_max_event_times(accesses, rule.window)
        .groupBy(*VISITOR_KEYS, "window_start", "seen_in_all")
        .agg(
            count("*").alias("accesses"),
            count_if(~_is_window_closed("seen_before", close_after)).alias("on_time"),
        )
        .withColumn("reason", reason)
        .filter((col("accesses") >= rule.limit) & isnotnull("reason"))
        .drop("seen_in_all")
    )


def _with_max_event_times(accesses: DataFrame, window_duration: timedelta) -> DataFrame:
    """Return each access's visitor and window, with the maximum `ts` before its delivery and across all deliveries."""
    delivery = floor_to_delivery().alias("delivery")
    # These unpartitioned windows run over one row per delivery (144 a day), regardless of the number of accesses.
    preceding_window = Window.orderBy("delivery").rowsBetween(
        Window.unboundedPreceding, -1
    )
    max_event_times = (
        accesses.groupBy(delivery)
        .agg(F.max("ts").alias("ts"))
        .select(
            "delivery",
            F.max("ts").over(preceding_window).alias("seen_before"),
            F.max("ts").over(Window.partitionBy()).alias("seen_in_all"),
        )
    )
    windowed = accesses.select(
        *VISITOR_KEYS,
        window_start("ts", window_duration).alias("window_start"),
        delivery,
    )
    return lookup_join(windowed, materialize(max_event_times), "delivery")


def _is_window_closed(max_ts_col: str, close_after: timedelta) -> Column:
    """Check whether `max_ts_col` is at least `close_after` past the window start. False if the timestamp is null."""
    return (shift_timestamp("window_start", close_after) <= col(max_ts_col)).eqNullSafe(
        True
    )
