"""Streaming filters that drop access events whose name is on the denylist."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from streamguard.batch.denylist_upkeep import compute_listed_delivery_ranges
from streamguard.cluster import cached
from streamguard.functions.time import floor_to_delivery
from streamguard.operators.joins import lookup_join, measure_size
from streamguard.operators.parsing import parse_accesses
from streamguard.operators.screening import drop_denylisted
from streamguard.settings import VISITOR_KEYS
from streamguard.sinks import Sink
from streamguard.sources.denylists import DenylistLoader
from streamguard.streaming.runtime import Job, StreamOptions, start_foreach_batch

PASSED_SCHEMA = "user_id bigint, name string"
PASSED_BY_DELIVERY_SCHEMA = f"{PASSED_SCHEMA}, ts timestamp, delivery timestamp"


def start_filter(
    lines: DataFrame, denylist: DenylistLoader, passed: Sink, options: StreamOptions
) -> Job:
    """Write the `user_id` and `name` of every access whose name is not denylisted. `ts` is optional in the input.

    The denylist is reloaded and its size measured for each micro-batch, so it may change, or grow too large to
    broadcast, while the job runs.
    """

    def filter_batch(batch_df: DataFrame, batch_id: int) -> None:
        passed(drop_denylisted(batch_df.select(*VISITOR_KEYS), denylist()), batch_id)

    return start_foreach_batch(
        options, "passed", parse_accesses(lines, require_ts=False), filter_batch
    )


def start_edited_filter(
    lines: DataFrame,
    entries: DenylistLoader,
    changes: DenylistLoader,
    passed: Sink,
    options: StreamOptions,
) -> Job:
    """Write the accesses whose name is not denylisted as of the end of their delivery interval.

    Entries and changes are reloaded for each micro-batch. The lookup is point-in-time: if a backlog spans several
    deliveries, each is checked against the denylist in effect for that delivery.
    """
    has_started = isnull("since") | (col("since") <= col("delivery"))
    has_not_ended = isnull("until") | (col("delivery") < col("until"))

    def filter_batch(batch_df: DataFrame, batch_id: int) -> None:
        accesses = batch_df.select(
            *VISITOR_KEYS, "ts", floor_to_delivery().alias("delivery")
        )
        with cached(compute_listed_delivery_ranges(entries(), changes())) as ranges:
            passed(
                lookup_join(
                    accesses,
                    measure_size(ranges),
                    "name",
                    "anti",
                    also=[has_started, has_not_ended],
                ),
                batch_id,
            )

    return start_foreach_batch(options, "passed", parse_accesses(lines), filter_batch)
