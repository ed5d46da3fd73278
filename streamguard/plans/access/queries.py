"""Queries on visitor access rates, late-arriving events and identity resolution."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from streamguard.batch import aliases, estimates, lateness, rates
from streamguard.operators.screening import drop_denylisted
from streamguard.plans.run import QueryRun
from streamguard.settings import RateLimit
from streamguard.sources.archive import Archive
from streamguard.streaming import rates as live


def access_counts_append_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append each visitor's final count per 30-second window when the watermark closes the window."""
    run = QueryRun(spark, data_dir, work_dir)
    counts = run.log("counts", live.FINAL_COUNT_SCHEMA)
    run.play_by_delivery(
        partial(live.start_final_counts, counts=counts.append),
        "access_lines",
        closing=True,
    )
    return counts.read()


def access_alerts_update_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Alert as soon as a visitor reaches 10 accesses in a 30-second window, and whenever that count increases."""
    run = QueryRun(spark, data_dir, work_dir)
    alerts = run.log("alerts", live.ALERT_SCHEMA)
    run.play_by_delivery(
        partial(live.start_alerts, alerts=alerts.append), "access_lines"
    )
    return alerts.read()


def frequent_visitors_board_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain a complete leaderboard of non-denylisted visitors with 10 or more accesses in a 30-second window."""
    run = QueryRun(spark, data_dir, work_dir)
    leaderboard = run.snapshot("board", live.LEADERBOARD_SCHEMA)
    run.play(
        partial(live.start_board, denylist=run.entries, board=leaderboard.replace),
        "access_lines",
    )
    return leaderboard.read()


def approx_heavy_visitors_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Track heavy hitter names in the access stream using fixed-size state."""
    run = QueryRun(spark, data_dir, work_dir)
    report = run.snapshot("heavy_names", live.HEAVY_HITTER_SCHEMA)
    run.play(partial(live.start_heavy_names, report=report.replace), "access_lines")
    return report.read()


def access_sliding_offenders(
    spark: SparkSession,
    data_dir: str,
    rule: RateLimit = RateLimit(),
    slide: timedelta = rates.SLIDE,
    offset: timedelta = rates.SLIDE_OFFSET,
) -> DataFrame:
    """Find rate limit offenders in sliding windows, which catch bursts that cross a tumbling window boundary."""
    return rates.find_sliding_window_offenders(
        Archive(spark, data_dir).accesses(), rule, slide, offset
    )


def access_rolling_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each visitor's peak rolling 30-second access count, and the offenders that tumbling windows miss."""
    return rates.find_rolling_peaks(Archive(spark, data_dir).accesses())


def offender_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a visitor's consecutive windows that breach the rate limit into one incident."""
    return rates.find_violation_streaks(Archive(spark, data_dir).accesses())


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize non-denylisted traffic and report each session's access rate to reveal constant-rate bots."""
    archive = Archive(spark, data_dir)
    return rates.sessionize_accesses(
        drop_denylisted(archive.accesses(), archive.entries())
    )


def rate_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare window durations and limits by how many visitors they flag, and how many of those are known abusers."""
    archive = Archive(spark, data_dir)
    return rates.sweep_rate_limits(archive.accesses(), archive.entries())


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accesses that each candidate watermark delay would drop as late."""
    return lateness.sweep_watermark_delays(Archive(spark, data_dir).accesses())


def missed_offenders_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rate limit breaches found by a full batch recomputation but missed by the watermarked stream."""
    return lateness.find_missed_offenders(Archive(spark, data_dir).accesses())


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of accesses per 30 seconds for denylisted and other visitors, to help tune the rate limit."""
    archive = Archive(spark, data_dir)
    return rates.compute_rate_quantiles(archive.accesses(), archive.entries())


def approx_distinct_visitors(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store 30-second sketches, and estimate distinct blocked and allowed visitors per 30 seconds, hour and day."""
    run = QueryRun(spark, data_dir, work_dir)
    sketches_df = run.store(
        "summaries", estimates.build_visitor_sketches(run.accesses(), run.entries())
    )
    return estimates.estimate_distinct_visitors(sketches_df)


def alias_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster user IDs and names that are linked by co-occurrence into identities."""
    return aliases.build_identity_clusters(Archive(spark, data_dir).accesses())
