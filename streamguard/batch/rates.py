"""Visitor access rate analysis: rolling peaks, violation streaks, sessions and rate limit parameter sweeps."""

from collections.abc import Sequence
from datetime import timedelta
from math import gcd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

from streamguard.functions.numbers import sum_if
from streamguard.functions.time import floor_to_multiple, to_micros, shift_timestamp
from streamguard.operators.joins import lookup_join, materialize
from streamguard.operators.ordered import TIME_SLICE, aggregate_gaps_by_block
from streamguard.operators.ranking import compute_count_quantiles
from streamguard.operators.screening import flag_denylisted
from streamguard.operators.windows import (
    aggregate_windows,
    find_rate_limit_breaches,
    count_visitor_accesses,
)
from streamguard.settings import SESSION_GAP, VISITOR_KEYS, RateLimit

# Sliding windows start at seconds 05, 15, 25 and so on, so they never align with a tumbling window.
SLIDE = timedelta(seconds=10)
SLIDE_OFFSET = timedelta(seconds=5)

# Target maximum number of (visitor, window) counts per task in a parameter sweep.
_COUNTS_PER_TASK = 1_000_000


def find_sliding_window_offenders(
    accesses: DataFrame,
    rate_limit: RateLimit = RateLimit(),
    slide: timedelta = SLIDE,
    offset: timedelta = SLIDE_OFFSET,
) -> DataFrame:
    """Find visitors who reach the limit in sliding windows that start every `slide` from `offset` after the epoch."""
    counts = aggregate_windows(
        accesses,
        VISITOR_KEYS,
        "ts",
        [count("*").alias("accesses")],
        rate_limit.window,
        slide,
        offset,
    )
    return counts.filter(col("accesses") >= rate_limit.limit)


def find_rolling_peaks(
    accesses: DataFrame, rate_limit: RateLimit = RateLimit()
) -> DataFrame:
    """Find visitors who reach the limit in any rolling window, and flag those that tumbling windows miss.

    Each access increments the rate at its timestamp and decrements it one window length later, in the next tumbling
    window. Each tumbling window is therefore self-contained, and a high-volume visitor's windows are sorted separately.
    Only visitors with enough accesses in two adjacent tumbling windows can reach the limit. If these candidates are
    few enough to broadcast, all other visitors' accesses are filtered out before the shuffle.
    """
    window_us = to_micros(rate_limit.window)
    pair_key = explode(
        array("window_start", shift_timestamp("window_start", rate_limit.window))
    ).alias("pair")
    grouped_by_pair = (
        count_visitor_accesses(accesses, rate_limit.window)
        .select(*VISITOR_KEYS, "accesses", pair_key)
        .groupBy(*VISITOR_KEYS, "pair")
    )
    candidate_pairs = grouped_by_pair.agg(F.sum("accesses").alias("accesses")).filter(
        col("accesses") >= rate_limit.limit
    )
    candidates = materialize(candidate_pairs.select(*VISITOR_KEYS).distinct())
    if candidates.fits_broadcast():
        accesses = lookup_join(accesses, candidates, VISITOR_KEYS, "semi")
    increments = accesses.groupBy(*VISITOR_KEYS, unix_micros("ts").alias("at")).agg(
        count("*").alias("change")
    )
    decrement = struct(
        (col("at") + window_us).alias("at"), (-col("change")).alias("change")
    )
    deltas = increments.select(
        *VISITOR_KEYS, inline(array(struct("at", "change"), decrement))
    )

    delta = col("change")
    running_window = Window.partitionBy(*VISITOR_KEYS, "window").orderBy("at")
    unbounded_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rate_at_start = -F.sum(least(delta, lit(0))).over(unbounded_window)
    rates = deltas.withColumn(
        "window", floor_to_multiple(col("at"), window_us)
    ).withColumns(
        {
            "rate": rate_at_start + F.sum(delta).over(running_window),
            "in_window": F.sum(greatest(delta, lit(0))).over(unbounded_window),
        }
    )
    return (
        rates.groupBy(*VISITOR_KEYS)
        .agg(
            F.max("rate").alias("rolling_peak"),
            timestamp_micros(
                F.min(when(col("rate") >= rate_limit.limit, col("at")))
            ).alias("first_over_at"),
            F.max("in_window").alias("window_peak"),
        )
        .filter(col("rolling_peak") >= rate_limit.limit)
        .withColumn("missed", col("window_peak") < rate_limit.limit)
    )


def find_violation_streaks(
    accesses: DataFrame, rate_limit: RateLimit = RateLimit()
) -> DataFrame:
    """Return one row per streak of consecutive windows in which a visitor reaches the limit."""
    # Gaps and islands: window start and row number advance together within a streak, so their difference identifies it.
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*VISITOR_KEYS).orderBy("window_start"))
        .cast("bigint")
    )
    return (
        find_rate_limit_breaches(accesses, rate_limit)
        .withColumn(
            "run",
            unix_micros("window_start") - row_number * to_micros(rate_limit.window),
        )
        .groupBy(*VISITOR_KEYS, "run")
        .agg(
            F.min("window_start").alias("streak_start"),
            shift_timestamp(F.max("window_start"), rate_limit.window).alias(
                "streak_end"
            ),
            count("*").alias("flagged_windows"),
            F.sum("accesses").alias("accesses"),
            F.max("accesses").alias("peak"),
        )
        .drop("run")
    )


def sessionize_accesses(accesses: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Split each visitor's accesses into sessions on inactivity over `gap`, with each session's min and max gap."""
    # A block is no longer than the session gap, so session boundaries can only fall between blocks.
    block_duration = min(TIME_SLICE, gap)
    duplicate_gap = when(col("copies") > 1, 0)
    block_aggs = [
        F.sum("copies").alias("accesses"),
        F.min(least("gap", duplicate_gap)).alias("min_gap"),
        F.max(greatest("gap", duplicate_gap)).alias("max_gap"),
    ]
    in_session_gap = when(col("gap_before") <= to_micros(gap), col("gap_before"))
    return (
        aggregate_gaps_by_block(
            accesses, VISITOR_KEYS, "ts", block_duration, block_aggs
        )
        .withColumn(
            "visit",
            count_if(in_session_gap.isNull()).over(
                Window.partitionBy(*VISITOR_KEYS).orderBy("block")
            ),
        )
        .groupBy(*VISITOR_KEYS, "visit")
        .agg(
            timestamp_micros(F.min("first")).alias("first_ts"),
            timestamp_micros(F.max("last")).alias("last_ts"),
            F.sum("accesses").alias("accesses"),
            F.min(least("min_gap", in_session_gap)).alias("min_gap_us"),
            F.max(greatest("max_gap", in_session_gap)).alias("max_gap_us"),
        )
        .drop("visit")
    )


def sweep_rate_limits(
    accesses: DataFrame,
    entries: DataFrame,
    window_seconds: Sequence[int] = (5, 30, 60),
    limits: Sequence[int] = (5, 10, 20, 50),
) -> DataFrame:
    """Count the flagged windows, flagged visitors and denylisted flagged visitors for each window length and limit.

    Accesses are pre-aggregated once, using the greatest common divisor of the window lengths. This leaves at most one
    row per visitor and base window, so all later steps share one shuffle. Spark would size its partitions by compressed
    bytes, but each row expands in memory to one count per length, so the partition count is based on the access count.
    """
    max_counts = accesses.count() * len(window_seconds)
    num_partitions = max(
        max_counts // _COUNTS_PER_TASK + 1,
        accesses.sparkSession.sparkContext.defaultParallelism,
    )
    window_start = floor_to_multiple(unix_seconds("window_start"), col("seconds"))
    flagged = (
        count_visitor_accesses(accesses, timedelta(seconds=gcd(*window_seconds)))
        .repartition(num_partitions, *VISITOR_KEYS)
        .withColumn("seconds", explode(lit(list(window_seconds))))
        .groupBy(*VISITOR_KEYS, "seconds", window_start)
        .agg(F.sum("accesses").alias("accesses"))
        .withColumn("limit", explode(lit(list(limits))))
        .filter(col("accesses") >= col("limit"))
        .groupBy(
            *VISITOR_KEYS,
            col("seconds").alias("window_seconds"),
            col("limit").alias("access_limit"),
        )
        .agg(count("*").alias("windows"))
    )
    # Add a placeholder row per combination so that those that flag no visitors still appear in the result.
    param_grid = (
        accesses.sparkSession.tvf.explode(lit(list(window_seconds)))
        .toDF("window_seconds")
        .withColumn("access_limit", explode(lit(list(limits))))
    )
    return (
        flag_denylisted(flagged, entries, costly=True)
        .unionByName(param_grid, allowMissingColumns=True)
        .groupBy(*param_grid.columns)
        .agg(
            sum_if(isnotnull("windows"), "windows").alias("flagged_windows"),
            count("windows").alias("flagged_visitors"),
            count_if("listed").alias("listed_visitors"),
        )
    )


def compute_rate_quantiles(
    accesses: DataFrame,
    entries: DataFrame,
    window_duration: timedelta = RateLimit.window,
    permilles: Sequence[int] = (500, 900, 990, 999),
) -> DataFrame:
    """Compute quantiles of the access count per visitor and window, grouped by denylist status.

    The quantiles are exact, since a histogram of the counts is smaller than a quantile sketch would be.
    """
    counts = flag_denylisted(
        count_visitor_accesses(accesses, window_duration), entries, costly=True
    )
    quantile_cols = {str(permille): permille for permille in permilles}
    return (
        compute_count_quantiles(counts, ["listed"], "accesses", quantile_cols)
        .unpivot(["listed", "total"], list(quantile_cols), "permille", "accesses")
        .select(
            "listed",
            col("permille").cast("int"),
            col("total").alias("visitor_windows"),
            "accesses",
        )
    )
