"""Streaming event-time aggregations of product attention.

By default, arbitrarily late records are counted, so state grows with the result. Set `lateness` on long-running
jobs to add a watermark, which evicts older windows and drops their late records.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, window

from streamguard.cluster import cached
from streamguard.functions.numbers import sum_if
from streamguard.functions.payload import build_attention_message
from streamguard.functions.time import to_interval_string
from streamguard.operators.parsing import parse_messages
from streamguard.operators.screening import flag_denylisted
from streamguard.operators.windows import (
    aggregate_sessions,
    aggregate_product_windows,
    score_aggregates,
    with_watermark,
)
from streamguard.settings import CURVE_WINDOW, SESSION_GAP, TREND_WINDOW, ScoreWeights
from streamguard.sinks import Sink
from streamguard.sinks.upserts import UpsertTable
from streamguard.sources.denylists import DenylistLoader
from streamguard.streaming.first_seen import deduplicate_stream
from streamguard.streaming.runtime import (
    Job,
    OutputSpec,
    StreamOptions,
    start,
    start_foreach_batch,
)

AVERAGE_SLIDE = timedelta(minutes=1)

_TOTALS_SCHEMA = "records bigint, sum_score double, avg_score double"
SLIDING_AVERAGE_SCHEMA = (
    f"product_id string, window_start timestamp, window_end timestamp, {_TOTALS_SCHEMA}"
)
SESSION_SCHEMA = f"product_id string, session_start timestamp, session_end timestamp, {_TOTALS_SCHEMA}"
ACTIVE_PRODUCT_SCHEMA = (
    "window_start timestamp, window_end timestamp, product_id string"
)
PUBLISHED = (
    "product_id string, window_start timestamp, avg_score double, sum_score double, msg_key string, "
    "msg_value string"
)
SPLIT_TOTALS_SCHEMA = "product_id string, clean_records bigint, clean_score double, denied_records bigint, denied_score double"

# Merge sessions within each partition before the shuffle; otherwise one task would get all of a hot product's records.
_LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def start_window_publisher(
    messages: DataFrame,
    topic: Sink,
    options: StreamOptions,
    length: timedelta = CURVE_WINDOW,
    weights: ScoreWeights = ScoreWeights(),
    lateness: timedelta | None = None,
) -> Job:
    """Publish the average and total score per product and window as a keyed JSON message whenever they change."""
    parsed = parse_messages(messages, weights)
    published = (
        aggregate_product_windows(
            with_watermark(options.valid_rows(parsed), "event_time", lateness), length
        )
        .select("product_id", "window_start", "avg_score", "sum_score")
        .withColumns(build_attention_message(length, avg="avg_score", now="sum_score"))
    )
    return start(options, OutputSpec("windows", published, topic, "update"), parsed)


def start_sliding_average(
    messages: DataFrame,
    points: Sink,
    options: StreamOptions,
    length: timedelta = TREND_WINDOW,
    slide: timedelta = AVERAGE_SLIDE,
    weights: ScoreWeights = ScoreWeights(),
    lateness: timedelta | None = None,
) -> Job:
    """Write updates to each product's average score over sliding windows of `length` that start every `slide`."""
    parsed = parse_messages(messages, weights)
    averages = aggregate_product_windows(
        with_watermark(options.valid_rows(parsed), "event_time", lateness),
        length,
        slide,
    )
    return start(options, OutputSpec("points", averages, points, "update"), parsed)


def start_active_products(
    messages: DataFrame,
    announcements: Sink,
    options: StreamOptions,
    length: timedelta = CURVE_WINDOW,
    lateness: timedelta | None = None,
) -> Job:
    """Emit each product once per window, as soon as its first record in that window arrives."""
    parsed = parse_messages(messages)
    records = with_watermark(options.valid_rows(parsed), "event_time", lateness)
    deduplicated = deduplicate_stream(
        records, [window("event_time", to_interval_string(length)), "product_id"]
    )
    active = deduplicated.selectExpr(
        "window.start AS window_start", "window.end AS window_end", "product_id"
    )
    return start(options, OutputSpec("active", active, announcements, "update"), parsed)


def start_sessions(
    messages: DataFrame,
    sessions: Sink,
    options: StreamOptions,
    gap: timedelta = SESSION_GAP,
    weights: ScoreWeights = ScoreWeights(),
    lateness: timedelta | None = None,
) -> Job:
    """Write all product sessions after every batch. A session ends after inactivity longer than `gap`.

    A late record can extend a session or merge two, so each batch's output replaces the previous one.
    With `lateness`, each session is instead appended once, when the watermark finalizes it.
    """
    parsed = parse_messages(messages, weights)
    records = with_watermark(options.valid_rows(parsed), "event_time", lateness)
    sessions_df = aggregate_sessions(
        records, ["product_id"], "event_time", score_aggregates(), gap
    )
    mode = "complete" if lateness is None else "append"
    return start(
        options,
        OutputSpec("sessions", sessions_df, sessions, mode, _LOCAL_SESSION_MERGE_CONF),
        parsed,
    )


def start_without_denied(
    messages: DataFrame,
    denylist: DenylistLoader,
    products: Sink,
    options: StreamOptions,
    weights: ScoreWeights = ScoreWeights(),
) -> Job:
    """Write each updated product's running count and score, split by whether the sender was denylisted at the time.

    The denylist is reloaded and joined per micro-batch, which a streaming plan cannot do upstream of an aggregation.
    Totals are therefore stored in a table in the checkpoint folder; each batch reads and upserts only its own products.
    """
    totals = UpsertTable(
        messages.sparkSession,
        options.checkpoint_of("totals"),
        SPLIT_TOTALS_SCHEMA,
        ["product_id"],
    )
    is_denylisted = col("listed")
    metrics = {
        "clean_records": count_if(~is_denylisted),
        "clean_score": sum_if(~is_denylisted, "score"),
        "denied_records": count_if(is_denylisted),
        "denied_score": sum_if(is_denylisted, "score"),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if totals.version() != batch_id:
            flagged = flag_denylisted(
                batch_df.select("product_id", "score", "sender"), denylist(), "sender"
            )
            with cached(
                flagged.groupBy("product_id").agg(
                    *(metrics[name].alias(name) for name in metrics)
                )
            ) as batch_totals:
                grouped = batch_totals.unionByName(
                    totals.rows_of(batch_totals, batch_id)
                ).groupBy("product_id")
                totals.append(
                    grouped.agg(*(F.sum(name).alias(name) for name in metrics)),
                    batch_id,
                )
        products(totals.changes(batch_id), batch_id)

    return start_foreach_batch(
        options, "products", parse_messages(messages, weights), process_batch
    )
