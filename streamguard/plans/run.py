"""Shared support for the built-in queries: a work directory for outputs, and replay of archived feeds as streams."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from datetime import timedelta
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from streamguard.cluster import new_work_dir, session_settings
from streamguard.operators.screening import union_denylists
from streamguard.sinks.folders import AtomicFolder
from streamguard.sinks.tables import LogTable, SnapshotTable
from streamguard.sinks.upserts import UpsertTable
from streamguard.sources import schemas
from streamguard.sources.archive import Archive
from streamguard.sources.deliveries import DeliveryStager
from streamguard.sources.denylists import FolderDenylist, DenylistLoader, TextDenylist
from streamguard.sources.feeds import batch_size, read_parquet_stream
from streamguard.streaming import runtime
from streamguard.streaming.runtime import (
    NO_DATA_BATCHES_KEY,
    Job,
    OutputSpec,
    StreamOptions,
)

# A streaming job's `start_` function with all arguments bound except its input streams and the `options` keyword.
JobStarter = Callable[..., Job]

# Session config key indicating that the archive's latest delivery may still receive rows.
GROWING_ARCHIVE_KEY = "spark.streamguard.growingArchive"


class QueryRun(Archive):
    """Execution context for one run of a query on an archive.

    Tables and checkpoints are written to `work_dir`, or to a new directory under `spark.checkpoint.dir`. Rerunning
    the same query in the same `work_dir` resumes the streams and replaces or updates the tables.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, work_dir: str | None
    ) -> None:
        super().__init__(spark, data_dir)
        self.work = AtomicFolder(spark, work_dir or new_work_dir(spark, "run"))
        self._resumable = work_dir is not None

    def log(self, name: str, schema: str | None = None) -> LogTable:
        """Return an append-only output table."""
        return LogTable(self.spark, self.work.child(name), schema)

    def upserts(
        self, name: str, schema: str, *keys: str, order: Sequence[str] = ()
    ) -> UpsertTable:
        """Return an output table that keeps the latest row per key."""
        return UpsertTable(self.spark, self.work.child(name), schema, keys, order)

    def snapshot(self, name: str, schema: str | None = None) -> SnapshotTable:
        """Return an output table that is fully replaced on each write."""
        return SnapshotTable(self.spark, self.work.child(name), schema)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite an output table with `df` and read it back."""
        table = self.snapshot(name)
        table.replace(df)
        return table.read()

    def own_denylist(
        self, schema: str = schemas.DENYLIST_ENTRY_SCHEMA
    ) -> FolderDenylist:
        """Return a writable denylist in the work directory, seeded from the archive's denylist table."""
        folder = AtomicFolder(self.spark, self.work.child("denylist"))
        if not folder.has("initial"):
            folder.publish("initial", self.entries())
        return FolderDenylist(self.spark, folder.path, schema)

    @contextmanager
    def denylist_file(self) -> Iterator[DenylistLoader]:
        """Restore the denylist text file from its archived lines and yield a loader for it.

        Embedded line feeds and a leading byte order mark do not survive a round trip through a text file.
        Archived lines with either are left out of the file and unioned back in by the loader.
        """
        names_df = self.file_names()
        is_unwritable = col("black_name").contains("\n") | col("black_name").startswith(
            "\ufeff"
        )
        with self.work.scratch() as temp_dir:
            path = self.work.child(f"{temp_dir}/denylist")
            names_df.filter(~is_unwritable).write.text(path, lineSep="\n")
            text_denylist = TextDenylist(self.spark, path, line_end="\n")
            yield lambda: union_denylists(
                text_denylist.read(), names_df.filter(is_unwritable)
            )

    def options(
        self, trigger: timedelta | None = None, quarantine: bool = False
    ) -> StreamOptions:
        """Build stream options with a checkpoint and an optional `quarantine` table in the work directory."""
        quarantine_sink = self.log("quarantine").append if quarantine else None
        return StreamOptions(self.work.child("checkpoint"), trigger, quarantine_sink)

    @contextmanager
    def deliveries(self, feed: str) -> Iterator[DeliveryStager]:
        """Stage the feed's files not read by an earlier run, and yield a stager that releases them in arrival order."""
        with (
            nullcontext("deliveries") if self._resumable else self.work.scratch()
        ) as staging_dir:
            path = self.work.child(f"{staging_dir}/{feed}")
            stager = DeliveryStager(self.spark, path, schemas.TABLE_SCHEMAS[feed])
            runtime.start(
                StreamOptions(path, None),
                OutputSpec("source", self._stream(feed), stager.stage),
            ).wait()
            yield stager

    def play(
        self, start_job: JobStarter, *feeds: str, quarantine: bool = False
    ) -> None:
        """Replay archived feeds through an order-independent job, in micro-batches of bounded size."""
        streams = (self._stream(feed, batch_size(self.spark)) for feed in feeds)
        start_job(*streams, options=self.options(quarantine=quarantine)).wait()

    def play_in_order(
        self, start_job: JobStarter, feed: str, quarantine: bool = False
    ) -> None:
        """Replay a feed through a job that requires arrival order but does not depend on batch boundaries."""
        with self.deliveries(feed) as stager:
            self._play_releases(
                start_job, stager, stager.release(batch_size(self.spark)), quarantine
            )

    def play_by_delivery(
        self,
        start_job: JobStarter,
        feed: str,
        quarantine: bool = False,
        closing: bool = False,
    ) -> None:
        """Replay a feed with one micro-batch per delivery, for jobs whose results depend on complete deliveries.

        The latest delivery of a growing archive is deferred to a later run. If a delivery receives rows after it has
        been processed, the run fails with `LateRowsError`.

        Set `closing` for a job that emits the results finalised by a delivery in the following batch. The job
        identifies that delivery through its `closed_by` keyword and gets a final empty batch to flush its output.
        """
        is_growing = self.spark.conf.get(GROWING_ARCHIVE_KEY, "false").lower() == "true"
        with self.deliveries(feed) as stager:
            releases = stager.release(whole=True, hold_newest=is_growing)
            if closing:
                start_job, releases = partial(
                    start_job, closed_by=stager.previous
                ), chain(releases, stager.flush())
            self._play_releases(start_job, stager, releases, quarantine)

    def _play_releases(
        self,
        start_job: JobStarter,
        stager: DeliveryStager,
        releases: Iterator[int],
        quarantine: bool,
    ) -> None:
        """Process any inbox backlog from an interrupted run, then process the releases one at a time."""
        with session_settings(self.spark, {NO_DATA_BATCHES_KEY: "false"}):
            job = start_job(
                stager.stream, options=self.options(timedelta(0), quarantine)
            )
        job.before_batch = partial(stager.clear_inbox, but_newest=True)
        with job:
            job.catch_up()
            for _ in releases:
                job.catch_up()
            job.finish()
        stager.clear_inbox()

    def _stream(self, feed: str, batch_bytes: int | None = None) -> DataFrame:
        return read_parquet_stream(
            self.spark, self.path(feed), schemas.TABLE_SCHEMAS[feed], batch_bytes
        )
