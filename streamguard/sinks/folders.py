"""Directory operations on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from streamguard.cluster import session_default


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a new Parquet directory, defaulting to TIMESTAMP_MICROS. Legacy INT96 is slower and has no statistics."""
    with session_default(
        df.sparkSession, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
    ):
        df.write.partitionBy(*partition_by).parquet(path)


class AtomicFolder:
    """A directory whose children, at any depth, are published atomically.

    Like streaming checkpoints, this requires a file system with atomic directory renames. Each child must have
    a single writer.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._at("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        # Children written entirely by this instance, which it may safely delete.
        self._made: set[str] = set()

    def child(self, name: str) -> str:
        """Return the path of a child."""
        return f"{self.path}/{name}"

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, so it resolves the same way on every node."""
        return self._files.makeQualified(self._at("")).toString()

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self.has("")

    def has(self, name: str) -> bool:
        """Return whether the child exists."""
        return self._files.exists(self._at(name))

    def create(self, name: str = "") -> str:
        """Create the directory, or its child `name`, if missing, and return its path."""
        if not self.has(name):
            self._files.mkdirs(self._at(name))
            self._made |= {name} - {""}
        return self.child(name).rstrip("/")

    def is_on_local_disk(self) -> bool:
        """Return whether the path is on the local file system rather than HDFS or an object store."""
        return self._files.getUri().getScheme() == "file"

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of the directory, or of its child `name`."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def find(self, pattern: str) -> list[str]:
        """Return the relative paths of the children that match a glob pattern."""
        statuses = self._files.globStatus(self._at(pattern)) or []
        return [
            "/".join(status.getPath().toString().split("/")[-1 - pattern.count("/") :])
            for status in statuses
        ]

    def numbers(self, partition_col: str) -> list[int]:
        """Return the integer values N of the `partition_col=N` directories, in ascending order."""
        return sorted(
            int(name.partition("=")[2]) for name in self.find(f"{partition_col}=*")
        )

    def move(self, source: str, target: str) -> None:
        """Rename a child."""
        self.create(target.rpartition("/")[0])
        if not self._files.rename(self._at(source), self._at(target)):
            raise OSError(
                f"could not move {self.child(source)} to {self.child(target)}"
            )
        if self._made.isdisjoint(_with_parents(source)):
            self._made -= _with_parents(target)
        else:
            self._made.discard(source)
            self._made.add(target)

    def publish(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        even_empty: bool = True,
    ) -> None:
        """Atomically write `df` as Parquet to the child `name`, unless it already exists.

        Data is written to a hidden staging directory first, so readers never see partial output. `df` is evaluated
        even if the child exists, so a stateful query can rebuild its state when it retries a batch.
        """
        if self.has(name):
            df.write.format("noop").mode("append").save()
            return
        write_metrics = Observation()
        if not even_empty:
            df = df.observe(write_metrics, count("*").alias("rows"))
        with self.scratch() as staging_dir:
            write_parquet(df, self.child(staging_dir), partition_by)
            if even_empty or write_metrics.get["rows"]:
                self.move(staging_dir, name)

    @contextmanager
    def scratch(self) -> Iterator[str]:
        """Yield the name of a temporary child that is hidden from readers and deleted on exit."""
        name = f"_scratch-{uuid.uuid4().hex}"
        self._made.add(name)
        try:
            yield name
        finally:
            self.discard(name)

    def discard(self, name: str) -> None:
        """Delete a child only if it was written entirely by this instance."""
        if name in self._made:
            self._made.remove(name)
            self._files.delete(self._at(name), True)

    def _at(self, name: str) -> JavaObject:
        return self._hadoop_path(self.child(name))


def _with_parents(path: str) -> set[str]:
    segments = path.split("/")
    return {"/".join(segments[: depth + 1]) for depth in range(len(segments))}
