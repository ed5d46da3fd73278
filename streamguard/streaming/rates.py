"""Streaming access counts: final window counts, early alerts, a visitor leaderboard and heavy hitters."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, window

from streamguard.cluster import cached
from streamguard.functions.time import (
    floor_to_delivery,
    to_interval_string,
    shift_timestamp,
    window_start,
)
from streamguard.operators.parsing import parse_accesses
from streamguard.operators.ranking import heavy_hitters
from streamguard.operators.screening import drop_denylisted
from streamguard.operators.windows import find_rate_limit_breaches
from streamguard.settings import VISITOR_KEYS, RateLimit
from streamguard.sinks import Sink
from streamguard.sources.denylists import DenylistLoader
from streamguard.streaming.runtime import Job, OutputSpec, StreamOptions, start

FINAL_COUNT_SCHEMA = "user_id bigint, name string, window_start timestamp, accesses bigint, delivery timestamp"
ALERT_SCHEMA = "user_id bigint, name string, window_start timestamp, delivery timestamp, accesses bigint"
LEADERBOARD_SCHEMA = (
    "user_id bigint, name string, window_start timestamp, accesses bigint"
)
HEAVY_HITTER_SCHEMA = "name string, accesses bigint, total_accesses bigint"

# To support chained stateful operators, Spark drops late rows using the previous batch's watermark. A single
# operator does not need that lag: with it disabled, a closed window rejects rows from the very next batch.
_EAGER_WATERMARK_CONF = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}

# Longer than the interval between year 1 and the Unix epoch.
_PRE_EPOCH_OFFSET = timedelta(days=800_000)


def delivery_now() -> Column:
    """Return the current delivery interval of a live feed."""
    return floor_to_delivery(current_timestamp())


def start_final_counts(
    lines: DataFrame,
    counts: Sink,
    options: StreamOptions,
    rule: RateLimit = RateLimit(),
    closed_by: Callable[[], Column] = delivery_now,
) -> Job:
    """Append each visitor's count per window once, when the watermark closes the window, then evict its state.

    Late accesses for a closed window are dropped. Rows include the `delivery` after which their window closed;
    when replaying a stored feed, pass `Deliveries.previous` as `closed_by`.
    """
    parsed = parse_accesses(lines)
    final_counts = _count_with_watermark(options.valid_rows(parsed), rule)

    def write_with_delivery(batch_df: DataFrame, batch_id: int) -> None:
        counts(batch_df.withColumn("delivery", closed_by()), batch_id)

    return start(
        options,
        OutputSpec(
            "counts", final_counts, write_with_delivery, "append", _EAGER_WATERMARK_CONF
        ),
        parsed,
    )


def start_alerts(
    lines: DataFrame,
    alerts: Sink,
    options: StreamOptions,
    rule: RateLimit = RateLimit(),
) -> Job:
    """Write a visitor's count and the triggering `delivery` on every update at or above the rate limit.

    Once a window closes, its state is evicted and late accesses for it are dropped.
    """
    parsed = parse_accesses(lines)
    counts = _count_with_watermark(
        options.valid_rows(parsed), rule, F.max(floor_to_delivery()).alias("delivery")
    )
    breaches = counts.filter(col("accesses") >= rule.limit)
    return start(
        options,
        OutputSpec("alerts", breaches, alerts, "update", _EAGER_WATERMARK_CONF),
        parsed,
    )


def start_board(
    lines: DataFrame,
    denylist: DenylistLoader,
    board: Sink,
    options: StreamOptions,
    rule: RateLimit = RateLimit(),
) -> Job:
    """After every batch, write all windows so far in which a non-denylisted visitor has reached the rate limit.

    Late accesses are always counted, so state is never evicted. The denylist is applied to the leaderboard rather
    than the input stream: the join is much smaller, and newly denylisted visitors are removed from the leaderboard.
    """
    parsed = parse_accesses(lines)

    def write_leaderboard(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            board(drop_denylisted(batch_df, denylist()), batch_id)

    breaches = find_rate_limit_breaches(options.valid_rows(parsed), rule)
    return start(
        options, OutputSpec("board", breaches, write_leaderboard, "complete"), parsed
    )


def start_heavy_names(
    lines: DataFrame, report: Sink, options: StreamOptions, share: float = 0.004
) -> Job:
    """After every batch, write the names whose estimated fraction of all accesses so far is at least `share`.

    State is bounded: one counter and one sketch that tracks a fixed number of names.
    """
    parsed = parse_accesses(lines)
    top_names = heavy_hitters(options.valid_rows(parsed), col("name"), share).toDF(
        "name", "accesses", "total_accesses"
    )
    return start(
        options, OutputSpec("heavy_names", top_names, report, "complete"), parsed
    )


def _count_with_watermark(
    accesses: DataFrame, rule: RateLimit, *extra_aggs: Column
) -> DataFrame:
    # Spark's watermark starts at the epoch. Shift timestamps forward by whole windows so pre-epoch windows close too.
    shifted_ts = shift_timestamp("ts", _PRE_EPOCH_OFFSET // rule.window * rule.window)
    watermarked = accesses.withColumn("time", shifted_ts).withWatermark(
        "time", to_interval_string(rule.delay)
    )
    window_cols = window_start("ts", rule.window).alias("window_start"), window(
        "time", to_interval_string(rule.window)
    )
    return (
        watermarked.groupBy(*VISITOR_KEYS, *window_cols)
        .agg(count("*").alias("accesses"), *extra_aggs)
        .drop("window")
    )
