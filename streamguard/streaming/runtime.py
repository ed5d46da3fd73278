"""Starting, awaiting and stopping the queries of a streaming job."""

import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from streamguard.cluster import session_settings, run_concurrently
from streamguard.functions.time import to_interval_string
from streamguard.operators import parsing
from streamguard.settings import TICK_INTERVAL
from streamguard.sinks import Sink
from streamguard.sinks.folders import AtomicFolder

_POLL_SECONDS = 0.1

# Controls whether Spark runs no-data micro-batches, which only close windows and fire timeouts.
NO_DATA_BATCHES_KEY = "spark.sql.streaming.noDataMicroBatches.enabled"

# Unless the session overrides it, keep state off-heap in RocksDB and upload only each batch's changelog.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a local disk, Spark's default checkpoint file manager spawns several shell commands for every file.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming job.

    `checkpoint` is a shared directory for source offsets and state; restart with the same one to resume.
    `trigger` is the micro-batch interval. If None, the job processes the available data and terminates.
    `quarantine` receives invalid rows with their validation error. If unset, they are skipped.
    With `strict`, an invalid row fails its micro-batch, and therefore the job.
    """

    checkpoint: str
    trigger: timedelta | None = TICK_INTERVAL
    quarantine: Sink | None = None
    strict: bool = False

    def valid_rows(self, parsed: DataFrame) -> DataFrame:
        """Return the valid rows of a parsed feed. In strict mode, an invalid row fails the query."""
        return parsing.strict(parsed) if self.strict else parsing.filter_valid(parsed)

    def checkpoint_of(self, name: str) -> str:
        """Return the checkpoint subdirectory for the named component of the job."""
        return f"{self.checkpoint.rstrip('/')}/{name}"


@dataclass(frozen=True)
class OutputSpec:
    """Specification of one query: its streaming DataFrame, sink, output mode and required session settings."""

    name: str
    rows: DataFrame
    sink: Sink
    mode: str = "append"
    settings: Mapping[str, str] = field(default_factory=dict)


class Job:
    """The running queries of one job, keyed by name. As a context manager, it stops them on exit.

    `before_batch` runs in a query's own thread, just before its sink. `at_end` runs once the job has processed all
    of its input, but not when it is stopped or fails.
    """

    def __init__(self) -> None:
        self.queries: dict[str, StreamingQuery] = {}
        self.before_batch: Callable[[], None] = lambda: None
        self.at_end: Callable[[], None] = lambda: None
        self._writing: dict[str, threading.RLock] = {}
        self._stopped = False

    def add(self, options: StreamOptions, output: OutputSpec) -> None:
        """Start a query and add it to the job."""
        write_lock = self._writing[output.name] = threading.RLock()

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with write_lock:
                self.before_batch()
                output.sink(batch_df, batch_id)

        self.queries[output.name] = _start_query(
            options, replace(output, sink=write_batch)
        )

    def wait(self) -> None:
        """Block until all queries have terminated. If one fails, stop the others and raise its error."""
        with self:
            running = list(self.queries.values())
            while running:
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
            if not self._stopped:
                self.at_end()

    def catch_up(self) -> None:
        """Block until all currently available source data has been written to the sinks."""
        for query in self.queries.values():
            query.processAllAvailable()

    def finish(self) -> None:
        """Process all currently available data, stop the queries and run the `at_end` callback."""
        with self:
            self.catch_up()
        self.at_end()

    def wait_for_rows(self, after: int) -> int:
        """Block until a batch with an ID greater than `after` has processed input rows, and return its ID.

        Use this instead of `catch_up` for queries with processing-time timeouts, which never become idle.
        """
        query = next(iter(self.queries.values()))
        while not query.awaitTermination(_POLL_SECONDS):
            for progress in query.recentProgress:
                if progress.batchId > after and progress.numInputRows:
                    return progress.batchId
        return after

    def wait_for_empty_state(self) -> None:
        """Block until each query reports no input rows and no state rows, as it also does if it never had input."""
        for query in self.queries.values():
            while not query.awaitTermination(_POLL_SECONDS):
                progress = query.lastProgress
                if progress and not progress.numInputRows + sum(
                    op.numRowsTotal for op in progress.stateOperators
                ):
                    break

    def stop(self) -> None:
        """Stop each query once its sink has finished writing the in-flight batch."""
        self._stopped = True
        for name, query in self.queries.items():
            self._writing[name].acquire()
            self._writing[name].release()
            query.stop()

    def __enter__(self) -> "Job":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.stop()


def start(
    options: StreamOptions, output: OutputSpec, parsed: DataFrame | None = None
) -> Job:
    """Start `output` and, if a quarantine sink is set, a second query that writes the invalid rows of `parsed` to it."""
    outputs = [output]
    if parsed is not None and options.quarantine:
        outputs.append(
            OutputSpec("quarantine", parsing.filter_invalid(parsed), options.quarantine)
        )
    job = Job()
    try:
        for spec in outputs:
            job.add(options, spec)
    except Exception:
        job.stop()
        raise
    return job


def start_foreach_batch(
    options: StreamOptions, name: str, parsed: DataFrame, batch_handler: Sink
) -> Job:
    """Start a job that calls `batch_handler` with the valid rows of each micro-batch.

    The same query writes to the quarantine sink, so a single-consumer source, such as a socket, loses no data.
    """

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        actions = [partial(batch_handler, options.valid_rows(batch_df), batch_id)]
        if options.quarantine:
            actions.append(
                partial(options.quarantine, parsing.filter_invalid(batch_df), batch_id)
            )
        run_concurrently(batch_df.sparkSession, *actions)

    return start(options, OutputSpec(name, parsed, route_batch))


def _start_query(options: StreamOptions, output: OutputSpec) -> StreamingQuery:
    writer = output.rows.writeStream.outputMode(output.mode).foreachBatch(output.sink)
    if options.trigger is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=to_interval_string(options.trigger))
    spark = output.rows.sparkSession
    # A query copies the session settings at startup, so the overrides are only needed while it starts.
    with session_settings(
        spark, {**_get_missing_defaults(spark, options), **output.settings}
    ):
        return writer.start(checkpointLocation=options.checkpoint_of(output.name))


def _get_missing_defaults(
    spark: SparkSession, options: StreamOptions
) -> dict[str, str]:
    defaults = dict(_STATE_STORE_DEFAULTS)
    if spark.sparkContext.master.startswith("local"):
        # State partitions are never coalesced, and Spark's default of 200 would overload a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    if AtomicFolder(spark, options.checkpoint).is_on_local_disk():
        defaults |= _LOCAL_DISK_DEFAULTS
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
