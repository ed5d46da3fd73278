"""Replay a stored feed to a streaming job in arrival order."""

import uuid
from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from streamguard.cluster import session_default
from streamguard.functions.time import floor_to_delivery, timestamp_literal
from streamguard.sinks.folders import AtomicFolder
from streamguard.sinks.tables import empty_table
from streamguard.sources.feeds import read_parquet_stream

# A row group cannot be split across tasks. At Parquet's 128 MiB default, one task would parse an entire delivery.
_ROW_GROUP_BYTES = 4 << 20


class LateRowsError(ValueError):
    """Raised when a feed has new rows in a delivery that the job has already processed."""


class DeliveryStager:
    """Stage feed rows by delivery (an `arrived_at` window) and release them to an inbox that `stream` reads.

    Each release enters the inbox in one atomic rename, so a micro-batch sees all of it, and is removed once the job
    has committed it. The folder layout tracks progress, so a later run on the same `path` resumes from there.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._nothing = empty_table(spark, schema)
        self._folder = AtomicFolder(spark, path)
        self._released = sorted(
            map(_parse_delivery_start, self._folder.find("{played,inbox}/*/start=*"))
        )
        self._last_played: str | None = None
        self.stream = read_parquet_stream(spark, self._folder.create("inbox"), schema)

    def stage(self, df: DataFrame, batch_id: int) -> None:
        """Stage new feed rows, partitioned by delivery. Usable as a sink; the file count scales with delivery size."""
        deliveries_df = df.withColumn("start", unix_micros(floor_to_delivery()))
        with session_default(
            df.sparkSession, "parquet.block.size", str(_ROW_GROUP_BYTES)
        ):
            self._folder.publish(
                f"staged/{batch_id}",
                deliveries_df.hint("rebalance", "start"),
                ["start"],
            )

    def release(
        self, batch_bytes: int = 0, whole: bool = False, hold_newest: bool = False
    ) -> Iterator[int]:
        """On each iteration, move the oldest deliveries that fit in `batch_bytes` (at least one) to the inbox.

        Yields the start of the latest released delivery in epoch microseconds. The remainder of a delivery that an
        earlier run partly released is handled like any other, unless `whole` requires complete deliveries. Such jobs
        can set `hold_newest` to leave the latest delivery staged instead.
        """
        paths_by_start = defaultdict(list)
        for path in self._folder.find("staged/*/start=*"):
            paths_by_start[_parse_delivery_start(path)].append(path)
        if (
            paths_by_start
            and self._released
            and min(paths_by_start) < self._released[-1] + whole
        ):
            raise LateRowsError(
                f"the feed has gained rows in a delivery that has been played from {self._folder.path}; "
                "start afresh in a new work folder"
            )
        starts = sorted(paths_by_start)[: len(paths_by_start) - hold_newest]
        pending_paths, pending_bytes = [], 0
        for start in starts:
            delivery_bytes = sum(map(self._folder.size, paths_by_start[start]))
            if pending_paths and pending_bytes + delivery_bytes > batch_bytes:
                yield self._hand_over(pending_paths)
                pending_paths, pending_bytes = [], 0
            pending_paths += paths_by_start[start]
            pending_bytes += delivery_bytes
        if pending_paths:
            yield self._hand_over(pending_paths)

    def flush(self) -> Iterator[int]:
        """Release an empty file to trigger one more batch, so the job can apply the last delivery's watermark."""
        if self._released:
            self._released.append(self._released[-1] + 1)
            self._folder.publish(
                f"{self._new_place('inbox')}/start={self._released[-1]}", self._nothing
            )
            yield self._released[-1]

    def clear_inbox(self, but_newest: bool = False) -> None:
        """Remove committed releases from the inbox, keeping only the last of this run's as a progress marker.

        Must not run while the stream is listing the inbox: call it within a batch or after the job has stopped.
        """
        releases = sorted(
            self._folder.find("inbox/*/start=*"), key=_parse_delivery_start
        )
        for release in releases[: len(releases) - but_newest]:
            name = release.split("/")[1]
            self._folder.move(f"inbox/{name}", f"played/{name}")
            if self._last_played:
                self._folder.discard(self._last_played)
            self._last_played = f"played/{name}"

    def previous(self) -> Column:
        """Return the start of the delivery before the latest release, which set the watermark for that release's batch."""
        return floor_to_delivery(
            timestamp_literal(self._released[-2] if len(self._released) > 1 else None)
        )

    def _hand_over(self, partition_paths: list[str]) -> int:
        """Collect staged partitions in one directory and move it to the inbox atomically.

        If interrupted, the partitions collected so far are treated as a single staged partition.
        """
        staging_dir = self._new_place("staged")
        batch_dir = f"{staging_dir}/start={_parse_delivery_start(partition_paths[0])}"
        for index, path in enumerate(partition_paths):
            self._folder.move(path, f"{batch_dir}/{index}")
        self._released.append(_parse_delivery_start(partition_paths[-1]))
        self._folder.move(
            batch_dir, f"{self._new_place('inbox')}/start={self._released[-1]}"
        )
        self._folder.discard(staging_dir)
        return self._released[-1]

    def _new_place(self, parent: str) -> str:
        self._folder.create(name := f"{parent}/{uuid.uuid4().hex}")
        return name


def _parse_delivery_start(name: str) -> int:
    return int(name.rpartition("=")[2])
