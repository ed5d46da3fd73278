"""Sources, denylists and sinks accept these location formats:

PATH                    Parquet files                  source, denylist or sink
text:PATH               text files                     source of lines, or a read-only denylist
socket://HOST:PORT      lines from a TCP socket        source of lines
kafka://SERVERS/TOPIC   a topic; see --kafka-option    source or sink
jdbc:URL#TABLE          a table; see --jdbc-option     denylist or sink
console                 standard output                sink
"""

from argparse import Namespace
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from streamguard.cli.arguments import Argument, key_value_argument
from streamguard.sinks import Sink, external
from streamguard.sinks.folders import AtomicFolder
from streamguard.sinks.tables import LogTable, SnapshotTable
from streamguard.sources import feeds, schemas
from streamguard.sources.denylists import (
    DenylistTable,
    FolderDenylist,
    JdbcDenylist,
    DenylistLoader,
    TextDenylist,
)

_DENYLIST_COLUMNS = ("black_id", "black_name")

CONNECTOR_ARGS = (
    key_value_argument(
        "--kafka-option",
        "an option of Spark's Kafka connector, such as startingOffsets=earliest",
    ),
    key_value_argument(
        "--jdbc-option",
        "an option of Spark's JDBC source, such as user=NAME; keep passwords in an @FILE",
    ),
    Argument(
        "--list-columns",
        "the columns of a JDBC denylist",
        nargs=2,
        default=_DENYLIST_COLUMNS,
        metavar=("ID", "NAME"),
    ),
    Argument(
        "--batch-bytes",
        "the bytes of Parquet files per micro-batch (default 256 MiB per core)",
        type=int,
    ),
    Argument(
        "--console-rows",
        "the most rows that the console shows of a batch (default all)",
        type=int,
    ),
)


@dataclass(frozen=True)
class Places:
    """Resolves CLI locations to sources, denylists and sinks. `resuming` is true if the job's checkpoint exists."""

    spark: SparkSession
    kafka_options: Mapping[str, str] = field(default_factory=dict)
    jdbc_options: Mapping[str, str] = field(default_factory=dict)
    list_columns: Sequence[str] = _DENYLIST_COLUMNS
    resuming: bool = False
    batch_bytes: int | None = None
    console_rows: int | None = None

    @classmethod
    def from_args(cls, spark: SparkSession, args: Namespace) -> "Places":
        """Create an instance from the parsed `CONNECTOR_ARGS`."""
        resuming = (
            "checkpoint" in args and AtomicFolder(spark, args.checkpoint).exists()
        )
        options = dict(args.kafka_option), dict(args.jdbc_option)
        return cls(
            spark,
            *options,
            args.list_columns,
            resuming,
            args.batch_bytes,
            args.console_rows,
        )

    def lines(self, location: str) -> DataFrame:
        """Read a stream of access or word lines."""
        if location.startswith("socket://"):
            address = urlsplit(location)
            return feeds.read_socket_stream(self.spark, address.hostname, address.port)
        if location.startswith("kafka://"):
            return feeds.messages_as_lines(self.messages(location))
        if location.startswith("text:"):
            return feeds.read_text_stream(self.spark, location.removeprefix("text:"))
        return self._parquet_feed(location, schemas.LINE_SCHEMA)

    def messages(self, location: str) -> DataFrame:
        """Read a stream of behaviour messages."""
        if location.startswith("kafka://"):
            return feeds.read_kafka_stream(
                self.spark, *_parse_servers_and_topic(location), self.kafka_options
            )
        return self._parquet_feed(location, schemas.MESSAGE_SCHEMA)

    def denylist(self, location: str) -> DenylistLoader:
        """Return a loader for the denylist at `location`."""
        if location.startswith("text:"):
            return TextDenylist(self.spark, location.removeprefix("text:")).read
        return self.denylist_table(location).read

    def denylist_table(self, location: str) -> DenylistTable:
        """Return the writable denylist table at `location`."""
        if location.startswith("text:"):
            raise ValueError(f"entries cannot be added to a text denylist: {location}")
        if location.startswith("jdbc:"):
            return JdbcDenylist(self.spark, self._jdbc(location), *self.list_columns)
        return FolderDenylist(self.spark, location)

    def sink(self, location: str, replace: bool = False) -> Sink:
        """Create a sink. With `replace`, each batch is a full snapshot that overwrites the target folder or table."""
        if location == "console":
            return external.console_sink(self.console_rows)
        if location.startswith("kafka://"):
            return external.kafka_sink(
                *_parse_servers_and_topic(location), self.kafka_options
            )
        if location.startswith("jdbc:"):
            return external.jdbc_sink(self._jdbc(location), replace)
        if not self.resuming and AtomicFolder(self.spark, location).numbers(
            "version" if replace else "batch"
        ):
            raise ValueError(
                f"{location} belongs to another checkpoint; a new job's batches would pass for repeats"
            )
        return (
            SnapshotTable(self.spark, location).replace
            if replace
            else LogTable(self.spark, location).append
        )

    def _parquet_feed(self, location: str, schema: str) -> DataFrame:
        return feeds.read_parquet_stream(
            self.spark,
            location,
            schema,
            self.batch_bytes or feeds.batch_size(self.spark),
        )

    def _jdbc(self, location: str) -> dict[str, str]:
        url, _, table = location.rpartition("#")
        if not url or not table:
            raise ValueError("a database table is named as jdbc:URL#TABLE")
        return {**self.jdbc_options, "url": url, "dbtable": table}


def _parse_servers_and_topic(location: str) -> tuple[str, str]:
    servers, _, topic = location.removeprefix("kafka://").partition("/")
    if not servers or not topic:
        raise ValueError(f"a topic is named as kafka://SERVERS/TOPIC, not {location}")
    return servers, topic
