"""Denylists backed by a text file, a Parquet folder or a database.

Streaming jobs call a denylist's `read` method for every micro-batch, so edits take effect without a restart.
"""

import hashlib
import uuid
from collections.abc import Callable, Iterable, Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from streamguard.sinks.folders import AtomicFolder, write_parquet
from streamguard.sources import schemas

DenylistLoader = Callable[[], DataFrame]

_COMPACTION_FAN_IN = 16
# Hidden directory inside a compacted subfolder, with a marker for each subfolder that it supersedes.
_REPLACES = "_replaces"


class DenylistTable(Protocol):
    """An appendable table of `black_id` and `black_name`, with no primary key."""

    def read(self) -> DataFrame:
        """Return the current entries."""

    def append(self, entries: DataFrame, receipt: str) -> None:
        """Append `entries`. Retrying the last call with the same `receipt`, a shared path, is idempotent."""


class TextDenylist:
    """A text file with one name per line, read verbatim: no trimming and no comment syntax.

    Lines end at LF, CR or CRLF, unless `line_end` sets a specific separator.
    """

    def __init__(
        self, spark: SparkSession, path: str, line_end: str | None = None
    ) -> None:
        self._spark = spark
        self._path = path
        self._line_end = line_end

    def read(self) -> DataFrame:
        """Return the names in a `black_name` column."""
        return self._spark.read.text(self._path, lineSep=self._line_end).toDF(
            "black_name"
        )


class FolderDenylist:
    """A denylist backed by all Parquet files at or below a path.

    Each append writes a subfolder. Once this instance has written sixteen, it compacts them into one. The superseded
    subfolders are only deleted at the next compaction, so concurrent readers can finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str = schemas.DENYLIST_ENTRY_SCHEMA,
    ) -> None:
        self._spark = spark
        self._folder = AtomicFolder(spark, path)
        self._schema = schema
        self._written: list[str] = []
        self._replaced: list[str] = []

    def read(self) -> DataFrame:
        """Return the current entries. A missing folder is an error, not an empty denylist."""
        if not self._folder.find("merged-*"):
            return self._read([self._folder.path])
        subfolders = set(self._folder.find("[^_.]*"))
        markers = (
            marker.split("/") for marker in self._folder.find(f"merged-*/{_REPLACES}/*")
        )
        active = subfolders - {
            superseded
            for compacted, _, superseded in markers
            if compacted in subfolders
        }
        return self._read(map(self._folder.child, sorted(active)))

    def append(self, entries: DataFrame, receipt: str) -> None:
        """Append `entries` atomically, as a subfolder named after a hash of `receipt`."""
        name = f"added-{hashlib.sha256(receipt.encode()).hexdigest()[:32]}"
        if self._folder.has(name):
            return
        if len(self._written) >= _COMPACTION_FAN_IN:
            self._merge()
        self._folder.publish(name, entries)
        self._written.append(name)

    def _read(self, paths: Iterable[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _merge(self) -> None:
        for name in self._replaced:
            self._folder.discard(name)
        compacted_dir = f"merged-{uuid.uuid4().hex}"
        entries = self._spark.read.parquet(
            *map(self._folder.child, self._written), mergeSchema=True
        )
        with self._folder.scratch() as temp_dir:
            write_parquet(entries.hint("rebalance"), self._folder.child(temp_dir))
            markers = AtomicFolder(
                self._spark, self._folder.child(f"{temp_dir}/{_REPLACES}")
            )
            for name in self._written:
                markers.create(name)
            self._folder.move(temp_dir, compacted_dir)
        self._replaced, self._written = self._written, [compacted_dir]


class JdbcDenylist:
    """A denylist backed by a database table.

    `options` are passed to Spark's JDBC source: `url`, `dbtable`, `user`, `password`, and for a large table
    `partitionColumn` with its bounds.
    """

    def __init__(
        self,
        spark: SparkSession,
        options: Mapping[str, str],
        id_column: str = "black_id",
        name_column: str = "black_name",
    ) -> None:
        self._spark = spark
        self._options = dict(options)
        self._columns = (id_column, name_column)

    def read(self) -> DataFrame:
        """Return the current entries."""
        table = self._spark.read.format("jdbc").options(**self._options).load()
        black_id, black_name = (table[column] for column in self._columns)
        return table.select(
            black_id.cast("bigint").alias("black_id"), black_name.alias("black_name")
        )

    def append(self, entries: DataFrame, receipt: str) -> None:
        """Insert `entries`, skipping any that an interrupted attempt already inserted.

        Tasks commit their inserts independently, so the expected final rows for these visitors are first
        saved under `receipt`. Each attempt then inserts only the rows that are still missing.
        """
        entries = entries.select("black_id", "black_name")
        existing = self.read().join(
            entries.distinct(), ["black_id", "black_name"], "semi"
        )
        folder = AtomicFolder(self._spark, receipt)
        if not folder.has("wanted"):
            folder.publish("wanted", existing.unionByName(entries))
        missing = (
            self._spark.read.schema(schemas.DENYLIST_ENTRY_SCHEMA)
            .parquet(folder.child("wanted"))
            .exceptAll(existing)
        )
        missing.toDF(*self._columns).write.format("jdbc").options(**self._options).mode(
            "append"
        ).save()
