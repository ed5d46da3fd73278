"""Parquet tables whose writes can be retried after a failure without losing or duplicating rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from streamguard.sinks.folders import AtomicFolder


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with the given schema, which the optimiser can prune from any plan."""
    return (
        spark.range(0)
        .select(lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
        .limit(0)
    )


class LogTable:
    """An append-only table with one `batch=N` partition per non-empty micro-batch, tied to one stream checkpoint.

    If `schema` is given, the table can be read before its first batch is written.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str | None = None
    ) -> None:
        self._spark = spark
        self._folder = AtomicFolder(spark, path)
        self._schema = schema

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently; usable as a sink. Batch 0 is written even if empty, to record the schema."""
        self._folder.publish(f"batch={batch_id}", batch_df, even_empty=batch_id == 0)

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        reader = self._spark.read
        if self._schema:
            reader = reader.schema(f"{self._schema}, batch bigint")
        return reader.parquet(self._folder.create()).drop("batch")


class SnapshotTable:
    """A table stored as full snapshots, where the `version=N` directory with the highest N is current.

    A job can read one version while it writes the next, and a failed write leaves the table unchanged.
    The latest `keep` versions are retained. Older versions are deleted only if this instance wrote them.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str | None = None, keep: int = 3
    ) -> None:
        self._spark = spark
        self._folder = AtomicFolder(spark, path)
        self._schema: str | StructType | None = schema
        self._keep = keep

    def version(self) -> int | None:
        """Return the current version number, or None if nothing has been written."""
        return max(self._folder.numbers("version"), default=None)

    def replace(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write `df` as the next version. When used as a sink, `version` is the batch ID, so retries are idempotent."""
        versions = self._folder.numbers("version")
        if version is None:
            version = max(versions, default=-1) + 1
        self._folder.publish(f"version={version}", df, partition_by)
        self._schema = self._schema or df.schema
        for expired_version in sorted({*versions, version})[: -self._keep]:
            self._folder.discard(f"version={expired_version}")

    def read(self, version: int | None = None) -> DataFrame:
        """Read the current snapshot or an earlier `version`. With a schema, an unwritten table reads as empty."""
        if version is None:
            version = self.version()
        reader = (
            self._spark.read.schema(self._schema) if self._schema else self._spark.read
        )
        if version is None:
            return reader.parquet(self._folder.create())
        return reader.parquet(self._folder.child(f"version={version}"))
