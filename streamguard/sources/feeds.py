"""Streaming sources for live feeds. Each conforms to `schemas.LINE_SCHEMA` or `schemas.MESSAGE_SCHEMA`."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp

# Session config key for the target input size of a file-based micro-batch, in bytes.
BATCH_BYTES_KEY = "spark.streamguard.batchBytes"
_BATCH_BYTES_PER_CORE = 256 << 20


def batch_size(spark: SparkSession) -> int:
    """Return the session's target input size for a file-based micro-batch, in bytes."""
    return int(
        spark.conf.get(
            BATCH_BYTES_KEY,
            str(_BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism),
        )
    )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the Parquet files at or below `path`, reading about `batch_bytes` per micro-batch."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    # Moved files keep their original modification time and must not be skipped as too old.
    reader = reader.option("maxFileAge", "36500d")
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(path)


def read_text_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream lines from the text files in a folder, timestamped with their micro-batch time."""
    return as_lines(
        spark.readStream.text(path).withColumn("timestamp", current_timestamp())
    )


def read_socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream lines from a TCP socket, timestamped on arrival. A socket cannot be replayed after a failure."""
    reader = spark.readStream.format("socket").options(
        host=host, port=port, includeTimestamp=True
    )
    return as_lines(reader.load())


def read_kafka_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream messages from a Kafka topic; `servers` is a comma-separated list. Requires Spark's Kafka connector."""
    kafka_options = {
        **(options or {}),
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
    }
    return as_messages(spark.readStream.format("kafka").options(**kafka_options).load())


def as_lines(df: DataFrame) -> DataFrame:
    """Convert `value` and `timestamp` columns to a line feed, using arrival time as event time."""
    return df.selectExpr("value AS line", "timestamp AS ts", "timestamp AS arrived_at")


def as_messages(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to a message feed."""
    return kafka_df.select(
        col("offset").alias("offset_no"),
        col("partition").cast("bigint").alias("partition_no"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        col("timestamp").alias("arrived_at"),
    )


def messages_as_lines(messages: DataFrame) -> DataFrame:
    """Convert a message feed to a line feed, for lines ingested through a topic."""
    return as_lines(
        messages.selectExpr(
            "CAST(msg_value AS string) AS value", "arrived_at AS timestamp"
        )
    )
