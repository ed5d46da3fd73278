"""Helpers for the Spark session and the checkpoint directory shared across the cluster."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_SETTINGS_LOCK = threading.RLock()
_DEFAULTS_LOCK = threading.Lock()
_default_ref_counts: Counter[tuple[int, str]] = Counter()


def get_session(app_name: str, master: str | None = None) -> SparkSession:
    """Get or create a session. If `master` is omitted, it comes from the spark-submit configuration."""
    builder = SparkSession.builder.appName(app_name)
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`, which outlives any executor.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="streamguard-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique work directory path under the shared directory."""
    return (
        f"{get_shared_dir(spark).rstrip('/')}/streamguard/{prefix}-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, truncating the lineage.

    Upstream shuffle files are no longer needed afterwards, so shuffle cleanup is enabled to free disk space immediately.
    """
    get_shared_dir(rows.sparkSession)
    with session_default(rows.sparkSession, _SHUFFLE_CLEANUP_KEY, "true"):
        # A DataFrame reads this setting when it is created.
        rows = rows.select("*")
    return rows.checkpoint()


def run_concurrently(
    spark: SparkSession,
    first_action: Callable[[], Result],
    *other_actions: Callable[[], Result],
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results. Errors are raised after all have finished."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action))
            for action in other_actions
        ]
        return [first_action(), *(future.result() for future in futures)]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the actions inside the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply `settings` inside the block and restore the previous values on exit. A lock serializes concurrent use."""
    with _SETTINGS_LOCK:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


@contextmanager
def session_default(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Apply a temporary default for an unset config key, and unset it when the last thread using it exits the block."""
    ref_key = id(spark), key
    with _DEFAULTS_LOCK:
        use_default = (
            ref_key in _default_ref_counts or spark.conf.get(key, None) is None
        )
        if use_default:
            spark.conf.set(key, value)
            _default_ref_counts[ref_key] += 1
    try:
        yield
    finally:
        with _DEFAULTS_LOCK:
            if use_default:
                _default_ref_counts[ref_key] -= 1
                if not _default_ref_counts[ref_key]:
                    del _default_ref_counts[ref_key]
                    spark.conf.unset(key)
