"""Event-time window aggregations for both batch and streaming DataFrames."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, session_window

from streamguard.functions.time import to_interval_string
from streamguard.settings import VISITOR_KEYS, RateLimit


def with_watermark(df: DataFrame, time_col: str, delay: timedelta | None) -> DataFrame:
    """Set a watermark so a stream can evict state and drop rows more than `delay` behind its maximum `time_col`.

    If `delay` is None, no watermark is set: late rows are always accepted and state is never evicted.
    """
    return (
        df if delay is None else df.withWatermark(time_col, to_interval_string(delay))
    )


def aggregate_windows(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggregates: Sequence[Column],
    duration: timedelta,
    slide: timedelta | None = None,
    offset: timedelta = timedelta(0),
) -> DataFrame:
    """Return the `keys`, `window_start`, `window_end` and `aggregates` of every non-empty window.

    Windows start every `slide`, aligned to `offset` after the epoch. `slide` defaults to `duration` (tumbling windows).
    """
    slide = slide or duration
    window = F.window(
        time_col,
        to_interval_string(duration),
        to_interval_string(slide),
        to_interval_string(offset % slide),
    )
    return _flatten_window(
        df.groupBy(*keys, window).agg(*aggregates), "window", "window"
    )


def aggregate_sessions(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggregates: Sequence[Column],
    gap: timedelta,
) -> DataFrame:
    """Return the `keys`, `session_start`, `session_end` and `aggregates` of each session window.

    Inactivity longer than `gap` starts a new session. A session ends `gap` after its last row.
    """
    sessions_df = df.groupBy(
        *keys, session_window(time_col, to_interval_string(gap))
    ).agg(*aggregates)
    return _flatten_window(sessions_df, "session_window", "session")


def count_visitor_accesses(accesses: DataFrame, duration: timedelta) -> DataFrame:
    """Count each visitor's `accesses` per tumbling window on `ts`, identified by `window_start`."""
    return aggregate_windows(
        accesses, VISITOR_KEYS, "ts", [count("*").alias("accesses")], duration
    ).drop("window_end")


def find_rate_limit_breaches(accesses: DataFrame, rule: RateLimit) -> DataFrame:
    """Return the per-window visitor counts that meet or exceed the rate limit."""
    return count_visitor_accesses(accesses, rule.window).filter(
        col("accesses") >= rule.limit
    )


def score_aggregates() -> list[Column]:
    """Return the `records`, `sum_score` and `avg_score` aggregate expressions for scored records."""
    return [
        count("*").alias("records"),
        F.sum("score").alias("sum_score"),
        avg("score").alias("avg_score"),
    ]


def aggregate_product_windows(
    records: DataFrame, duration: timedelta, slide: timedelta | None = None
) -> DataFrame:
    """Aggregate each product's scores per `event_time` window."""
    return aggregate_windows(
        records, ["product_id"], "event_time", score_aggregates(), duration, slide
    )


def count_words_by_window(words: DataFrame, duration: timedelta) -> DataFrame:
    """Count the `occurrences` of each word per `ts` window. Words with a null `ts` are excluded."""
    counts_df = aggregate_windows(
        words, ["word"], "ts", [count("*").alias("occurrences")], duration
    )
    return counts_df.select("window_start", "window_end", "word", "occurrences")


def _flatten_window(df: DataFrame, window_col: str, prefix: str) -> DataFrame:
    index = df.columns.index(window_col)
    bounds = [
        col(window_col)[field].alias(f"{prefix}_{field}") for field in ("start", "end")
    ]
    return df.select(*df.columns[:index], *bounds, *df.columns[index + 1 :])
