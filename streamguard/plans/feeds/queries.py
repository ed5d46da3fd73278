"""Queries that ingest, validate, mirror and audit the raw feeds."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from streamguard.batch import feed_health, ingest
from streamguard.cluster import run_concurrently
from streamguard.operators.parsing import RECORD_FIELDS, parse_accesses, parse_messages
from streamguard.plans.run import QueryRun
from streamguard.sources.archive import Archive
from streamguard.streaming import topics


def access_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Parse access lines into a typed table, quarantine invalid ones, and return every line with its status."""
    run = QueryRun(spark, data_dir, work_dir)
    table = run.snapshot("accesses")
    ingest.load_with_quarantine(parse_accesses(run.table("access_lines")), table)
    return table.read().drop("outcome")


def behavior_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Decode and score messages into a typed table, quarantine invalid ones, and return one row per offset."""
    run = QueryRun(spark, data_dir, work_dir)
    table = run.snapshot("records")
    ingest.load_with_quarantine(
        parse_messages(run.table("behavior_messages").distinct()), table
    )
    return table.read().select("partition_no", "offset_no", "status", *RECORD_FIELDS)


def feed_strict_validation(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load only deliveries with no malformed rows, and report on every delivery of both feeds."""
    run = QueryRun(spark, data_dir, work_dir)
    load_tasks = (
        partial(
            ingest.load_clean_deliveries, run.table(feed), parser, run.snapshot(feed)
        )
        for feed, parser in ingest.PARSERS.items()
    )
    return _union_feed_reports(
        dict(zip(ingest.PARSERS, run_concurrently(spark, *load_tasks)))
    )


def topic_mirror_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Mirror the topic's values to target and display sinks, and return the target's values hex-encoded."""
    run = QueryRun(spark, data_dir, work_dir)
    target_table = run.log("target", "msg_value binary")
    display_table = run.log("display")
    run.play(
        partial(
            topics.start_mirror,
            target=target_table.append,
            display=display_table.append,
        ),
        "behavior_messages",
    )
    return target_table.read().select(F.hex("msg_value").alias("value_hex"))


def behavior_dedup_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate valid messages to avoid double counting, keeping the first occurrence of each."""
    run = QueryRun(spark, data_dir, work_dir)
    deduplicated_table = run.log("unique", topics.DEDUPLICATED_SCHEMA)
    run.play_in_order(
        partial(topics.start_dedup, unique=deduplicated_table.append),
        "behavior_messages",
    )
    return deduplicated_table.read()


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each partition of the archived topic for missing and duplicate offsets."""
    return feed_health.audit_offsets(
        Archive(spark, data_dir).table("behavior_messages")
    )


def trigger_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's micro-batch sizes at trigger intervals of 1, 5, 30 and 60 seconds."""
    archive = Archive(spark, data_dir)
    payload_cols = {
        "access_lines": "line",
        "behavior_messages": "msg_value",
        "word_lines": "line",
    }
    arrivals = {
        feed: feed_health.extract_arrivals(archive.table(feed), column)
        for feed, column in payload_cols.items()
    }
    return feed_health.profile_trigger_intervals(_union_feed_reports(arrivals))


def feed_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's arrival delays, to help choose the watermark delay for streaming state eviction."""
    archive = Archive(spark, data_dir)
    profiles = {
        "access_lines": feed_health.profile_arrival_delays(archive.accesses(), "ts"),
        "behavior_messages": feed_health.profile_arrival_delays(
            archive.records(), "event_time"
        ),
        "word_lines": feed_health.profile_arrival_delays(
            archive.table("word_lines"), "ts"
        ),
    }
    return _union_feed_reports(profiles)


def _union_feed_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    labelled_dfs = (
        report_df.select(lit(feed).alias("feed"), "*")
        for feed, report_df in reports.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)
