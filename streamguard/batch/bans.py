"""Applies the rate limit to stored accesses, with bans that take effect by event time."""

import time
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    get,
    isnull,
    lit,
    posexplode,
    sequence,
    sort_array,
    timestamp_micros,
    unix_micros,
    when,
)

from streamguard.cluster import checkpoint
from streamguard.functions.numbers import sum_if
from streamguard.functions.time import to_micros, shift_timestamp
from streamguard.operators.joins import lookup_join, materialize, measure_size
from streamguard.operators.screening import drop_denylisted
from streamguard.operators.windows import (
    aggregate_windows,
    find_rate_limit_breaches,
    count_visitor_accesses,
)
from streamguard.settings import VISITOR_KEYS, RateLimit
from streamguard.sinks.folders import AtomicFolder
from streamguard.sources.denylists import DenylistTable


def find_new_offenders(
    accesses: DataFrame, entries: DataFrame, rule: RateLimit = RateLimit()
) -> DataFrame:
    """Return a denylist entry for each unlisted visitor who breaches the rate limit, with the `first_window` in breach."""
    offenders = (
        find_rate_limit_breaches(accesses, rule)
        .groupBy(*VISITOR_KEYS)
        .agg(F.min("window_start"))
    )
    return drop_denylisted(offenders, entries, costly=True).toDF(
        "black_id", "black_name", "first_window"
    )


def add_offenders_to_denylist(
    accesses: DataFrame,
    denylist: DenylistTable,
    journal_path: str,
    rule: RateLimit = RateLimit(),
) -> None:
    """Append new offenders to the denylist. Idempotent, since a second run finds their names already listed.

    Offenders first go to a write-ahead log at `journal_path`, and each run starts by replaying what an interrupted run
    left pending. Otherwise a name written with only one of its ids would count as listed and never get the others.
    """
    spark = accesses.sparkSession
    journal = AtomicFolder(spark, journal_path)

    def commit_pending() -> None:
        for batch_id in sorted(
            {*journal.numbers("noted")} - {*journal.numbers("done")}
        ):
            denylist.append(
                spark.read.parquet(journal.child(f"noted={batch_id}")),
                journal.child(f"receipt={batch_id}"),
            )
            journal.create(f"done={batch_id}")

    commit_pending()
    journal.publish(
        f"noted={time.time_ns()}", find_new_offenders(accesses, denylist.read(), rule)
    )
    commit_pending()


def compute_permanent_bans(
    accesses: DataFrame, entries: DataFrame, rule: RateLimit = RateLimit()
) -> DataFrame:
    """Return each unlisted name that breaches the rate limit; `banned_from` is when its first breach becomes final."""
    banned_from = shift_timestamp(
        F.min("window_start"), rule.window + rule.delay
    ).alias("banned_from")
    return drop_denylisted(
        find_rate_limit_breaches(accesses, rule).groupBy("name").agg(banned_from),
        entries,
        costly=True,
    )


def filter_allowed_accesses(
    accesses: DataFrame, entries: DataFrame, bans: DataFrame
) -> DataFrame:
    """Keep accesses whose name is neither denylisted nor banned by the stored `bans` as of their `ts`."""
    # Merge the denylist and the bans first, so the accesses are joined only once.
    blocked_names = (
        bans.unionByName(
            entries.select(col("black_name").alias("name")), allowMissingColumns=True
        )
        .groupBy("name")
        .agg(
            F.min("banned_from").alias("banned_from"),
            bool_or(isnull("banned_from")).alias("listed"),
        )
    )
    joined = lookup_join(
        accesses.select(*VISITOR_KEYS, "ts"),
        measure_size(blocked_names),
        "name",
        "left",
    )
    is_allowed = isnull("listed") | (~col("listed") & (col("ts") < col("banned_from")))
    return joined.filter(is_allowed).select(*VISITOR_KEYS, "ts")


def compute_ban_impact(
    accesses: DataFrame, entries: DataFrame, rule: RateLimit = RateLimit()
) -> DataFrame:
    """For each ban from `compute_permanent_bans`, count the accesses `passed` before it and `blocked` by it.

    A ban applies to all ids of a name. `bystanders` counts the blocked ids that never breach the limit themselves.
    """
    banned_accesses = lookup_join(
        accesses, materialize(compute_permanent_bans(accesses, entries, rule)), "name"
    )
    count_aggs = [
        count("*").alias("accesses"),
        count_if(col("ts") >= col("banned_from")).alias("blocked"),
    ]
    is_bystander = (col("peak") < rule.limit) & (col("blocked") > 0)
    return (
        aggregate_windows(
            banned_accesses,
            [*VISITOR_KEYS, "banned_from"],
            "ts",
            count_aggs,
            rule.window,
        )
        .groupBy(*VISITOR_KEYS, "banned_from")
        .agg(
            F.sum("accesses").alias("accesses"),
            F.sum("blocked").alias("blocked"),
            F.max("accesses").alias("peak"),
        )
        .groupBy("name", "banned_from")
        .agg(
            F.sum(col("accesses") - col("blocked")).alias("passed"),
            F.sum("blocked").alias("blocked"),
            count_if(is_bystander).alias("bystanders"),
            sum_if(is_bystander, "blocked").alias("bystanders_blocked"),
        )
    )


def compute_temporary_bans(
    accesses: DataFrame,
    entries: DataFrame,
    rule: RateLimit = RateLimit(),
    length: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Compute bans for unlisted names, each lasting `length` from the end of the window that triggers it.

    A breach during a ban neither extends it nor starts another, so each ban depends on the previous one.
    This sequential scan reads one value per breached window, so it scales with the time range, not the traffic.
    """
    if length <= timedelta(0) or length % rule.window:
        raise ValueError("a ban must last a whole number of windows")
    per_name = count_visitor_accesses(accesses, rule.window).groupBy(
        "name", unix_micros("window_start").alias("window")
    )
    window_counts = checkpoint(
        per_name.agg(
            F.sum("accesses").alias("accesses"), F.max("accesses").alias("peak")
        )
    )

    window_micros = to_micros(rule.window)
    ban_micros = to_micros(length)
    bans = (
        drop_denylisted(window_counts.filter(col("peak") >= rule.limit), entries)
        .groupBy("name")
        .agg(
            sort_array(collect_list(col("window") + window_micros)).alias("breach_ends")
        )
        .select(
            "name",
            posexplode(_filter_by_min_gap("breach_ends", ban_micros)).alias(
                "index", "start"
            ),
        )
    )
    banned_windows = sequence(
        "start", col("start") + (ban_micros - window_micros), lit(window_micros)
    )
    return (
        bans.withColumn("window", explode(banned_windows))
        .join(window_counts, ["name", "window"], "left")
        .groupBy(
            "name",
            timestamp_micros("start").alias("ban_start"),
            timestamp_micros(col("start") + ban_micros).alias("ban_end"),
            (col("index") + 1).alias("ban_no"),
        )
        .agg(coalesce(F.sum("accesses"), lit(0)).alias("blocked"))
    )


def _filter_by_min_gap(array_col: str, min_gap: int) -> Column:
    """Keep the first value of an ascending array, then each value more than `min_gap` above the last one kept."""

    def append_if_gap_exceeded(acc: Column, value: Column) -> Column:
        return when(
            value > element_at(acc, -1) + min_gap, array_append(acc, value)
        ).otherwise(acc)

    return aggregate(array_col, array(get(array_col, 0)), append_if_gap_exceeded)
