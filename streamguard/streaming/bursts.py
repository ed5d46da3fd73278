"""Join the access and behaviour streams to find the records a visitor sends during and after an access burst."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
)

from streamguard.cluster import cached
from streamguard.functions.time import to_micros, window_start
from streamguard.operators.joins import lookup_join, measure_size
from streamguard.operators.parsing import parse_accesses, parse_messages
from streamguard.operators.windows import find_rate_limit_breaches
from streamguard.settings import VISITOR_KEYS, RateLimit, ScoreWeights
from streamguard.sinks import Sink
from streamguard.sinks.upserts import CompactedLog
from streamguard.streaming.runtime import Job, OutputSpec, StreamOptions, start

JOIN_HORIZON = timedelta(minutes=5)

MATCH_SCHEMA = "user_id bigint, name string, window_start timestamp, product_id string, records bigint, sum_score double"

# A `burst` state row is a window in which a visitor reached the rate limit. A `sent` row aggregates records per
# sender, product, window and batch. Windows are identified by their start in epoch microseconds.
_STATE_KEYS = ("kind", "user_id", "name", "product_id", "window")
_STATE_SCHEMA = "user_id bigint, name string, product_id string, window bigint, records bigint, score double, kind string"
# State is bucketed by event time, one horizon per bucket. Bucket IDs wrap around at this count.
_NUM_BUCKETS = 4096


def start_burst_matching(
    lines: DataFrame,
    messages: DataFrame,
    matches: Sink,
    options: StreamOptions,
    rule: RateLimit = RateLimit(),
    horizon: timedelta = JOIN_HORIZON,
    weights: ScoreWeights = ScoreWeights(),
) -> Job:
    """Write `MATCH_SCHEMA` rows: per burst and product, records sent under that name within `horizon` of its start.

    Either feed may run ahead, and arbitrarily late rows are counted; a burst's matches are re-emitted when a new
    record matches it. A stream-stream join would have to keep every row in state, with a hot key's rows in one task.
    Instead, streaming state holds only access counts, while bursts and aggregated records are joined from a log.
    Each batch reads only the event-time buckets that contain or are adjacent to its own rows.
    """
    if horizon <= timedelta(0) or horizon % rule.window:
        raise ValueError("the horizon must be a whole number of windows")
    parsed_lines = parse_accesses(lines)
    parsed_messages = parse_messages(messages, weights)
    events = _union_bursts_and_records(
        options.valid_rows(parsed_lines), options.valid_rows(parsed_messages), rule
    )
    bucket_expr = pmod("window", lit(to_micros(horizon) * _NUM_BUCKETS)) / to_micros(
        horizon
    )
    state_log = CompactedLog(
        lines.sparkSession,
        options.checkpoint_of("cells"),
        _STATE_SCHEMA,
        bucket_expr,
        _merge_state_rows,
    )
    # Explode each burst into the windows it covers to turn the range join into an equi-join.
    covered_windows = sequence(
        "start",
        col("start") + to_micros(horizon - rule.window),
        lit(to_micros(rule.window)),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_log.append(
            batch_df.groupBy(*_STATE_KEYS).agg(
                count("*").alias("records"), F.sum("score").alias("score")
            ),
            batch_id,
        )
        state_df = state_log.entries()
        if batch_id:
            updated_buckets = (
                state_log.added(batch_id).agg(collect_set("slot")).first()[0]
            )
            state_df = state_df.filter(
                col("slot").isin(
                    {
                        (bucket + offset) % _NUM_BUCKETS
                        for bucket in updated_buckets
                        for offset in (-1, 0, 1)
                    }
                )
            )
        with cached(
            _find_affected_bursts(state_df, batch_id, covered_windows).withColumn(
                "window", explode(covered_windows)
            )
        ) as bursts:
            matches(
                _join_bursts_to_records(bursts, state_df.filter(col("kind") == "sent")),
                batch_id,
            )

    parsed = parsed_lines.unionByName(parsed_messages, allowMissingColumns=True)
    return start(
        options, OutputSpec("matches", events, process_batch, "update"), parsed
    )


def _union_bursts_and_records(
    accesses: DataFrame, records: DataFrame, rule: RateLimit
) -> DataFrame:
    bursts = find_rate_limit_breaches(accesses, rule).selectExpr(
        "'burst' AS kind", *VISITOR_KEYS, "window_start AS time"
    )
    sent_records = records.selectExpr(
        "'sent' AS kind", "sender AS name", "product_id", "score", "event_time AS time"
    )
    events = bursts.unionByName(
        sent_records.filter(isnotnull("name")), allowMissingColumns=True
    )
    return events.withColumn(
        "window", unix_micros(window_start("time", rule.window))
    ).drop("time")


def _merge_state_rows(cells: DataFrame, complete: bool) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("records", "score"))
    return cells.groupBy(*_STATE_KEYS, "slot").agg(
        *sums, F.min("version").alias("version")
    )


def _find_affected_bursts(
    state_df: DataFrame, batch_id: int, covered_windows: Column
) -> DataFrame:
    """Return the bursts first seen in this batch, plus existing bursts that match any of its records."""
    bursts = (
        state_df.filter(col("kind") == "burst")
        .groupBy(*VISITOR_KEYS, col("window").alias("start"))
        .agg((F.min("version") == batch_id).alias("new"))
    )
    if batch_id == 0:
        return bursts.drop("new")
    new_record_keys = state_df.filter(
        (col("kind") == "sent") & (col("version") == batch_id)
    ).select("name", "window")
    existing_bursts = bursts.filter(~col("new")).withColumn(
        "window", explode(covered_windows)
    )
    matched_bursts = (
        lookup_join(
            existing_bursts, measure_size(new_record_keys), ["name", "window"], "semi"
        )
        .drop("window")
        .distinct()
    )
    return bursts.filter("new").unionByName(matched_bursts).drop("new")


def _join_bursts_to_records(bursts: DataFrame, sent_records: DataFrame) -> DataFrame:
    return (
        lookup_join(
            sent_records.drop("user_id"), measure_size(bursts), ["name", "window"]
        )
        .groupBy(
            *VISITOR_KEYS, timestamp_micros("start").alias("window_start"), "product_id"
        )
        .agg(F.sum("records").alias("records"), F.sum("score").alias("sum_score"))
    )
