"""Denylist maintenance: merges its sources, applies operator changes and builds its history.

Names are compared exactly. Changes take effect in order of `changed_at`, then `change_id`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from streamguard.cluster import checkpoint
from streamguard.functions.time import floor_to_delivery
from streamguard.operators.ordered import running_aggregate_by_time
from streamguard.operators.parsing import STATUS_OK, filter_valid, filter_invalid
from streamguard.operators.screening import get_denylisted_names
from streamguard.sinks.tables import SnapshotTable

EDITABLE_DENYLIST_SCHEMA = "black_name string, black_id bigint, changed_at timestamp, change_id bigint, state string"


def merge_denylists(file_entries: DataFrame, entries: DataFrame) -> DataFrame:
    """Return one row per non-empty name in the file or the table, with its lowest id and its row count in each."""
    combined = entries.withColumn("in_table", lit(True)).unionByName(
        file_entries, allowMissingColumns=True
    )
    return (
        combined.filter(col("black_name") != "")
        .groupBy("black_name")
        .agg(
            F.min("black_id").alias("black_id"),
            count_if(isnull("in_table")).alias("file_rows"),
            count("in_table").alias("table_rows"),
        )
    )


def parse_changes(changes: DataFrame) -> DataFrame:
    """Add a validation `status` to each change: `missing` (null name or timestamp), `bad_kind` or `ok`."""
    status = (
        when(isnull("black_name") | isnull("changed_at"), "missing")
        .when(col("change_kind").isin("add", "remove"), STATUS_OK)
        .otherwise("bad_kind")
    )
    return changes.withColumn("status", status)


class EditableDenylist:
    """A persisted denylist with one row per name that accepts operator changes in any order.

    A removed name moves from the `state=listed` partition to `state=removed`. It stays there as a tombstone, so
    an older addition that arrives late or is replayed cannot restore it.
    """

    def __init__(self, table: SnapshotTable) -> None:
        self._table = table

    def start_from(self, entries: DataFrame) -> None:
        """Initialize the table with each name in `entries` and its lowest id. No-op if already initialized."""
        if self._table.version() is not None:
            return
        by_name = entries.filter(isnotnull("black_name")).groupBy("black_name")
        initial_entries = by_name.agg(
            F.min("black_id").alias("black_id"),
            lit(None).cast("timestamp").alias("changed_at"),
            lit(None).cast("bigint").alias("change_id"),
            lit("listed").alias("state"),
        )
        self._table.replace(initial_entries, partition_by=["state"])

    def apply(self, changes: DataFrame) -> DataFrame:
        """Upsert or soft-delete each name based on its latest change. Return the invalid changes with their status."""
        parsed = parse_changes(changes)
        existing = self._table.read()
        state = when(col("change_kind") == "add", "listed").otherwise("removed")
        updates = (
            filter_valid(parsed).withColumn("state", state).select(*existing.columns)
        )
        latest_change = F.max(
            struct("changed_at", "change_id", "black_id", "state")
        ).alias("last")
        merged = (
            existing.union(updates)
            .groupBy("black_name")
            .agg(latest_change)
            .select("black_name", "last.*")
        )
        self._table.replace(merged.select(*existing.columns), partition_by=["state"])
        return filter_invalid(parsed)

    def read(self) -> DataFrame:
        """Return the currently listed names, with the id and timestamp from the change that listed them, if any."""
        return (
            self._table.read()
            .filter(col("state") == "listed")
            .select("black_name", "black_id", "changed_at")
        )


def resolve_changes(changes: DataFrame) -> DataFrame:
    """Resolve valid changes to one `listed` state per `name` and timestamp `at`, using the highest `change_id`."""
    return (
        filter_valid(parse_changes(changes))
        .groupBy(col("black_name").alias("name"), col("changed_at").alias("at"))
        .agg(max_by(col("change_kind") == "add", "change_id").alias("listed"))
    )


def compute_listed_delivery_ranges(entries: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute the ranges [`since`, `until`) of deliveries that end with a `name` listed. Null means unbounded.

    Only a name's last change in each delivery counts, so it has at most one row per delivery.
    """
    name_window = Window.partitionBy("name").orderBy("since")
    return (
        _build_timeline(entries, changes)
        .groupBy("name", floor_to_delivery("at").alias("since"))
        .agg(coalesce(max_by("listed", "at"), lit(True)).alias("listed"))
        .withColumn("until", lead("since").over(name_window))
        .filter("listed")
        .drop("listed")
    )


def build_listing_history(entries: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the continuous periods during which each name was listed, numbered chronologically from 1.

    `listed_from` is null for a name listed from the start, and `listed_until` is null while it is still listed.
    """
    # Gaps and islands: split a name's timeline after every removal. Each segment with an addition is one period.
    removal_flag = (~col("listed")).cast("bigint")
    timeline = _build_timeline(entries, changes).withColumn("removals", removal_flag)
    periods = (
        running_aggregate_by_time(timeline, ["name"], "removals", F.sum, "at")
        .groupBy(col("name").alias("black_name"), col("removals") - removal_flag)
        .agg(
            F.min(when(col("listed"), struct("at"))).alias("opening"),
            F.max(when(~col("listed"), col("at"))).alias("listed_until"),
        )
        .filter(isnotnull("opening"))
        .selectExpr(
            "black_name", "1 AS period_no", "opening.at AS listed_from", "listed_until"
        )
    )
    numbered = running_aggregate_by_time(
        checkpoint(periods), ["black_name"], "period_no", F.sum, "listed_from"
    )
    return numbered.withColumn("period_no", col("period_no").cast("int"))


def _build_timeline(entries: DataFrame, changes: DataFrame) -> DataFrame:
    """Union the resolved changes with the initial names, as additions with a null timestamp that sorts first."""
    initial_names = get_denylisted_names(entries).withColumn("listed", lit(True))
    return resolve_changes(changes).unionByName(initial_names, allowMissingColumns=True)
