"""Sinks for external systems. Writes are at-least-once: a batch may be repeated if a job fails while writing it."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    struct,
    to_json,
)

from streamguard.cluster import cached
from streamguard.sinks import Sink

_ROWS_PER_FETCH = 50_000


def console_sink(max_rows: int | None = None) -> Sink:
    """Return a sink that prints each batch's size and untruncated rows, up to `max_rows`, fetched in chunks."""

    def print_batch(batch_df: DataFrame, batch_id: int) -> None:
        string_cols = (
            coalesce(batch_df[name].cast("string"), lit("NULL"))
            for name in batch_df.columns
        )
        with cached(
            batch_df.select(make_valid_utf8(concat_ws(" | ", *string_cols)))
        ) as lines_df:
            row_count = lines_df.count()
            print(
                f"Batch {batch_id}: {row_count} rows",
                " | ".join(batch_df.columns),
                sep="\n",
            )
            display_df = lines_df if max_rows is None else lines_df.limit(max_rows)
            for (line,) in display_df.repartition(
                row_count // _ROWS_PER_FETCH + 1
            ).toLocalIterator():
                print(line)

    return print_batch


def to_kafka_records(df: DataFrame) -> DataFrame:
    """Map `msg_key` and `msg_value` to Kafka's `key` and `value`, defaulting to a null key and the row as JSON."""
    key = col("msg_key") if "msg_key" in df.columns else lit(None)
    value = (
        col("msg_value") if "msg_value" in df.columns else to_json(struct(*df.columns))
    )
    return df.select(
        key.cast("binary").alias("key"), value.cast("binary").alias("value")
    )


def kafka_sink(
    bootstrap_servers: str, topic: str, options: Mapping[str, str] | None = None
) -> Sink:
    """Return a sink that writes each batch to a Kafka topic. Requires Spark's Kafka connector."""
    write_options = {
        **(options or {}),
        "kafka.bootstrap.servers": bootstrap_servers,
        "topic": topic,
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        to_kafka_records(batch_df).write.format("kafka").options(**write_options).mode(
            "append"
        ).save()

    return write_batch


def jdbc_sink(options: Mapping[str, str], overwrite: bool = False) -> Sink:
    """Return a sink that inserts each batch using Spark's JDBC `options`. `overwrite` truncates the table first."""
    write_options = {"truncate": "true", **options}

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.format("jdbc").options(**write_options).mode(
            "overwrite" if overwrite else "append"
        ).save()

    return write_batch


def fan_out(*sinks: Sink) -> Sink:
    """Return a sink that writes each batch to all `sinks`, caching it to avoid recomputation."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            for sink in sinks:
                sink(batch_df, batch_id)

    return write_batch
