"""Audit reports on what the denylist blocks and what it misses.

Accesses are aggregated before the denylist join, so a high-volume visitor joins as a single row.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    least,
    try_divide,
)

from streamguard.batch.denylist_upkeep import merge_denylists, resolve_changes
from streamguard.cluster import checkpoint
from streamguard.functions.numbers import sum_if
from streamguard.functions.spelling import normalize_name
from streamguard.functions.time import window_start
from streamguard.operators.joins import lookup_join, materialize, measure_size
from streamguard.operators.ordered import as_of_join
from streamguard.operators.screening import (
    drop_denylisted,
    get_denylisted_names,
    flag_denylisted,
)
from streamguard.operators.similarity import join_within_one_edit
from streamguard.operators.sketches import bloom_build, probe_bloom_filter
from streamguard.settings import VISITOR_KEYS


def summarize_traffic(
    parsed: DataFrame,
    denylist: DataFrame,
    window_duration: timedelta = timedelta(seconds=30),
) -> DataFrame:
    """Count the invalid, blocked and passed lines in each arrival-time window."""
    window = window_start("arrived_at", window_duration).alias("window_start")
    visitors = parsed.groupBy(window, *VISITOR_KEYS).agg(count("*").alias("lines"))
    is_allowed = isnotnull("name") & ~col("listed")
    return (
        flag_denylisted(visitors, denylist, costly=True)
        .groupBy("window_start")
        .agg(
            F.sum("lines").alias("total_lines"),
            sum_if(isnull("name"), "lines").alias("invalid"),
            sum_if(col("listed"), "lines").alias("blocked"),
            sum_if(is_allowed, "lines").alias("passed"),
            count_if(is_allowed).alias("passed_visitors"),
        )
        .withColumn(
            "blocked_share", try_divide("blocked", col("blocked") + col("passed"))
        )
    )


def build_hit_report(
    accesses: DataFrame, file_entries: DataFrame, entries: DataFrame
) -> DataFrame:
    """Report each denylisted name's sources and its blocked access and id counts, including names with no hits."""
    hits = (
        _aggregate_by_visitor(accesses)
        .groupBy(col("name").alias("black_name"))
        .agg(
            F.sum("accesses").alias("blocked"),
            count("*").alias("user_ids"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )
    names = merge_denylists(file_entries, entries)
    sources = names.selectExpr(
        "black_name", "file_rows > 0 AS in_file", "table_rows > 0 AS in_table"
    )
    return sources.join(hits, "black_name", "left").fillna(0, ["blocked", "user_ids"])


def find_renamed_visitors(accesses: DataFrame, entries: DataFrame) -> DataFrame:
    """Find visitors whose id is denylisted but whose name is not, with that id's first listed name in sort order."""
    listed_ids = entries.groupBy(col("black_id").alias("user_id")).agg(
        F.min("black_name").alias("listed_name")
    )
    matched = lookup_join(
        _aggregate_by_visitor(accesses),
        measure_size(entries).reshaped(listed_ids),
        "user_id",
        costly=True,
    )
    return drop_denylisted(matched, entries, costly=True).select(
        *VISITOR_KEYS, "listed_name", "accesses", "first_ts", "last_ts"
    )


def find_similar_names(accesses: DataFrame, entries: DataFrame) -> DataFrame:
    """Find all pairs of an unlisted visitor name and a denylisted name within edit distance 1 after normalization."""
    listed = get_denylisted_names(entries)
    unlisted = _count_by_name(accesses).join(listed, "name", "anti")
    left = materialize(unlisted.withColumn("left_text", normalize_name("name")))
    right = materialize(
        listed.select(
            col("name").alias("black_name"), normalize_name("name").alias("right_text")
        )
    )
    pairs = join_within_one_edit(
        left.rows.select("left_text").toDF("text"),
        right.rows.select("right_text").toDF("text"),
    )
    with_original_names = lookup_join(
        lookup_join(checkpoint(pairs), left, "left_text"),
        right,
        "right_text",
        costly=True,
    )
    return with_original_names.select("name", "black_name", "distance", "accesses")


def find_stale_decisions(
    accesses: DataFrame, entries: DataFrame, changes: DataFrame
) -> DataFrame:
    """Count, per name, the accesses on which the initial denylist and the point-in-time denylist disagree."""
    resolved_changes = checkpoint(resolve_changes(changes))
    change_ranges = resolved_changes.groupBy("name").agg(
        F.min("at").alias("first_edit"), F.max("at").alias("last_edit")
    )
    changed_names = materialize(
        flag_denylisted(change_ranges, entries, costly=True).withColumnRenamed(
            "listed", "stale"
        )
    )
    # Decisions before a name's first change are correct, and all accesses after its last change share one decision.
    access_counts = (
        lookup_join(
            accesses.select("name", "ts"),
            changed_names,
            "name",
            also=[col("ts") >= col("first_edit")],
        )
        .groupBy("name", "stale", least("ts", "last_edit").alias("at"))
        .agg(*_count_and_time_range_aggs())
    )
    return (
        as_of_join(
            checkpoint(access_counts), resolved_changes, ["name"], "at", "listed"
        )
        .filter(col("listed") != col("stale"))
        .groupBy("name")
        .agg(
            sum_if(col("listed"), "accesses").alias("wrongly_passed"),
            sum_if(col("stale"), "accesses").alias("wrongly_blocked"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )


def build_bloom_filter(denylist: DataFrame) -> DataFrame:
    """Build a Bloom filter from the denylist, using under 3 bytes per name."""
    names = materialize(get_denylisted_names(denylist))
    return bloom_build(names.rows, "name", names.count)


def check_names_with_bloom_filter(
    accesses: DataFrame, bloom_filter: DataFrame, denylist: DataFrame
) -> DataFrame:
    """Return each visitor name with its access count, exact match (`listed`) and Bloom filter match (`suspected`)."""
    return probe_bloom_filter(
        bloom_filter,
        flag_denylisted(_count_by_name(accesses), denylist, costly=True),
        "name",
        "suspected",
    )


def _count_and_time_range_aggs() -> list[Column]:
    return [
        count("*").alias("accesses"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    ]


def _aggregate_by_visitor(accesses: DataFrame) -> DataFrame:
    return accesses.groupBy(*VISITOR_KEYS).agg(*_count_and_time_range_aggs())


def _count_by_name(accesses: DataFrame) -> DataFrame:
    return accesses.groupBy("name").agg(count("*").alias("accesses"))
