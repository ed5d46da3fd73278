"""Streaming jobs that mirror and deduplicate the message topic."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from streamguard.operators.parsing import parse_messages
from streamguard.operators.windows import with_watermark
from streamguard.settings import ScoreWeights
from streamguard.sinks import Sink
from streamguard.sinks.external import fan_out
from streamguard.streaming.first_seen import deduplicate_stream
from streamguard.streaming.runtime import Job, OutputSpec, StreamOptions, start

DEDUPLICATED_SCHEMA = (
    "partition_no bigint, offset_no bigint, arrived_at timestamp, product_id string, event_time timestamp, "
    "score double"
)


def start_mirror(
    messages: DataFrame, target: Sink, display: Sink, options: StreamOptions
) -> Job:
    """Copy every `msg_value`, byte for byte and without its key, to both sinks.

    A single query writes to both, so the topic is read once and neither sink can run ahead of the other.
    """
    return start(
        options,
        OutputSpec("mirror", messages.select("msg_value"), fan_out(target, display)),
    )


def start_dedup(
    messages: DataFrame,
    unique: Sink,
    options: StreamOptions,
    weights: ScoreWeights = ScoreWeights(),
    lateness: timedelta | None = None,
) -> Job:
    """Deduplicate valid messages, appending the first occurrence by arrival time, partition and offset.

    Duplicates share a key and value and may arrive arbitrarily far apart, so state is kept indefinitely by default.
    `lateness` sets an event-time watermark: older messages are evicted from state and dropped on arrival.
    """
    parsed = parse_messages(messages, weights)
    records = with_watermark(options.valid_rows(parsed), "event_time", lateness)
    first_record = F.min(
        struct("arrived_at", "partition_no", "offset_no", "product_id", "score")
    ).alias("first")
    deduplicated = (
        deduplicate_stream(
            records, ["event_time", "msg_key", "msg_value"], first_record
        )
        .select("event_time", "first.*")
        .select(
            "partition_no",
            "offset_no",
            "arrived_at",
            "product_id",
            "event_time",
            "score",
        )
    )
    return start(options, OutputSpec("unique", deduplicated, unique, "update"), parsed)
