"""Streaming jobs that track each product's current and cumulative attention score.

`now_data` is the score for a product's latest tick. `avg_data` is the cumulative sum since its state was created;
it is named after the `avg` field of the published messages.
"""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from streamguard.functions.payload import build_attention_message
from streamguard.functions.time import shift_timestamp, window_start
from streamguard.operators.parsing import parse_messages
from streamguard.settings import SESSION_GAP, ExpiryPolicy, ScoreWeights
from streamguard.sinks import Sink
from streamguard.sinks.folders import AtomicFolder
from streamguard.streaming.attention_state import AttentionStateStore
from streamguard.streaming.runtime import Job, StreamOptions, start_foreach_batch

LIVE_EXPIRY = ExpiryPolicy(timedelta(seconds=30))
PUBLISH_EXPIRY = ExpiryPolicy(timedelta(minutes=5))

# Published messages are keyed by 30-minute windows that start at minutes 02 and 32.
_MESSAGE_WINDOW = timedelta(minutes=30)
_MESSAGE_OFFSET = timedelta(minutes=2)

UPDATE_SCHEMA = "product_id string, tick timestamp, now_data double, avg_data double, first_time timestamp, expired boolean"
PUBLISHED_SCHEMA = (
    "product_id string, window_start timestamp, tick timestamp, now_data double, avg_data double, "
    "msg_key string, msg_value string"
)
SUMMARY_SCHEMA = (
    "product_id string, first_tick timestamp, last_tick timestamp, now_data double, avg_data double, "
    "first_time timestamp, updated boolean, expired boolean"
)


def start_live(
    messages: DataFrame,
    updates: Sink,
    options: StreamOptions,
    expiry: ExpiryPolicy = LIVE_EXPIRY,
    weights: ScoreWeights = ScoreWeights(),
) -> Job:
    """Write `UPDATE_SCHEMA` rows: attention scores per product and tick, and zero scores when a state expires."""
    report = partial(_as_updates, expiry=expiry)
    return _start_tracking(
        parse_messages(messages, weights), expiry, report, updates, options
    )


def start_publisher(
    messages: DataFrame,
    topic: Sink,
    options: StreamOptions,
    expiry: ExpiryPolicy = PUBLISH_EXPIRY,
    weights: ScoreWeights = ScoreWeights(),
) -> Job:
    """Write `PUBLISHED_SCHEMA` rows: a keyed JSON message per product and tick. State expiry publishes nothing.

    Each tick is published once, when a record from a later tick shows it is complete or when the input ends. To allow
    for this, the sink receives batch ID 2N for micro-batch N, and 2N + 1 for a final flush after it. Messages with the
    same key are written by one task in time order, so the last one on the topic is the latest.
    """
    state_store = AttentionStateStore(
        messages.sparkSession, options.checkpoint_of("states")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        topic(
            _as_messages(
                state_store.advance(batch_df, 2 * batch_id, expiry, complete_ticks=True)
            ),
            2 * batch_id,
        )

    def publish_last_tick() -> None:
        if (version := state_store.version()) is not None and not flush_markers.has(
            f"batch={version | 1}"
        ):
            topic(
                _as_messages(state_store.release_held(version | 1, expiry)), version | 1
            )
            flush_markers.create(f"batch={version | 1}")

    # Spark does not track the final flush, so a failed one has to be retried here.
    flush_markers = AtomicFolder(
        messages.sparkSession, options.checkpoint_of("endings")
    )
    if (state_store.version() or 0) % 2:
        publish_last_tick()
    job = start_foreach_batch(
        options, "attention", parse_messages(messages, weights), process_batch
    )
    job.at_end = publish_last_tick
    return job


def start_idle_expiry(
    messages: DataFrame,
    ended: Sink,
    options: StreamOptions,
    timeout: timedelta = SESSION_GAP,
    weights: ScoreWeights = ScoreWeights(),
) -> Job:
    """Append one `SUMMARY_SCHEMA` row per state when it is evicted for being idle longer than `timeout`."""
    return _start_tracking(
        parse_messages(messages, weights),
        ExpiryPolicy(timeout, renew=True),
        _as_expired_summaries,
        ended,
        options,
    )


def read_live_summaries(spark: SparkSession, options: StreamOptions) -> DataFrame:
    """Return `SUMMARY_SCHEMA` rows for the states still active after an attention job's last batch."""
    return _as_summaries(
        AttentionStateStore(spark, options.checkpoint_of("states")).alive()
    )


def _start_tracking(
    parsed: DataFrame,
    expiry: ExpiryPolicy,
    report: Callable[[DataFrame], DataFrame],
    sink: Sink,
    options: StreamOptions,
) -> Job:
    state_store = AttentionStateStore(
        parsed.sparkSession, options.checkpoint_of("states")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink(report(state_store.advance(batch_df, batch_id, expiry)), batch_id)

    return start_foreach_batch(options, "attention", parsed, process_batch)


def _as_updates(states: DataFrame, expiry: ExpiryPolicy) -> DataFrame:
    def replace_if_expired(column: str, replacement: Column | float | None) -> Column:
        return when(col("expired"), replacement).otherwise(col(column))

    return states.select(
        "product_id",
        replace_if_expired(
            "last_tick", shift_timestamp("last_tick", expiry.timeout)
        ).alias("tick"),
        replace_if_expired("now_data", 0.0).alias("now_data"),
        replace_if_expired("avg_data", 0.0).alias("avg_data"),
        replace_if_expired("first_time", None).alias("first_time"),
        "expired",
    )


def _as_messages(states: DataFrame) -> DataFrame:
    window = window_start("last_tick", _MESSAGE_WINDOW, _MESSAGE_OFFSET).alias(
        "window_start"
    )
    return (
        states.filter(~col("expired"))
        .select(
            "product_id", window, col("last_tick").alias("tick"), "now_data", "avg_data"
        )
        .repartition("product_id", "window_start")
        .sortWithinPartitions("product_id", "tick")
        .withColumns(
            build_attention_message(_MESSAGE_WINDOW, avg="avg_data", now="now_data")
        )
    )


def _as_expired_summaries(states: DataFrame) -> DataFrame:
    return _as_summaries(states.filter("expired"))


def _as_summaries(states: DataFrame) -> DataFrame:
    updated = (col("last_tick") > col("first_tick")).alias("updated")
    return states.select(*states.drop("expired").columns, updated, "expired")
