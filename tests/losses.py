"""Fault injection that simulates executor loss in a local Spark session."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def losing_shuffles(spark: SparkSession, every: int = 3) -> Iterator[None]:
    """Unregister all shuffle output at intervals of `every` jobs, forcing Spark to recompute it."""
    jvm_context = spark.sparkContext._jsc.sc()
    stop_event = threading.Event()
    scheduler = jvm_context.dagScheduler()
    map_output_tracker = jvm_context.env().mapOutputTracker()

    def drop_shuffle_outputs() -> int:
        drop_count = 0
        last_job_count = scheduler.numTotalJobs()
        while not stop_event.wait(0.02):
            if (job_count := scheduler.numTotalJobs()) >= last_job_count + every:
                map_output_tracker.removeOutputsOnExecutor("driver")
                drop_count = drop_count + 1
                last_job_count = job_count
        return drop_count

    with ThreadPoolExecutor(1) as pool:
        drop_count_future = pool.submit(drop_shuffle_outputs)
        try:
            yield
        finally:
            stop_event.set()
    assert drop_count_future.result(), "the work ended before anything was lost"
