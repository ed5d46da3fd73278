"""Queries on product attention scores."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from streamguard.batch import attention, estimates
from streamguard.operators.screening import flag_denylisted
from streamguard.plans.run import QueryRun
from streamguard.settings import ExpiryPolicy
from streamguard.sources.archive import Archive
from streamguard.streaming import attention as live
from streamguard.streaming import attention_windows as windows
from streamguard.streaming import bursts
from streamguard.streaming.wall_clock import IDLE_EXPIRY, start_wall_clock

_TOPIC = "behavior_messages"


def attention_live_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Emit each product's current and running attention per tick; state for a product seen once expires after 30 s."""
    run = QueryRun(spark, data_dir, work_dir)
    updates = run.upserts("updates", live.UPDATE_SCHEMA, "product_id", "tick")
    run.play_in_order(
        partial(live.start_live, updates=updates.append), _TOPIC, quarantine=True
    )
    return updates.read()


def attention_publish_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish current and running attention as keyed JSON, and return the latest message per key."""
    run = QueryRun(spark, data_dir, work_dir)
    topic = run.upserts(
        "topic", live.PUBLISHED_SCHEMA, "product_id", "window_start", order=["tick"]
    )
    run.play_in_order(
        partial(live.start_publisher, topic=topic.append), _TOPIC, quarantine=True
    )
    return topic.read().drop("tick")


def attention_idle_expiry_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Summarize each attention state, whether expired after 5 minutes of inactivity or still active."""
    run = QueryRun(spark, data_dir, work_dir)
    expired_states = run.log("ended", live.SUMMARY_SCHEMA)
    run.play_in_order(
        partial(live.start_idle_expiry, ended=expired_states.append), _TOPIC
    )
    return expired_states.read().unionByName(
        live.read_live_summaries(spark, run.options())
    )


def attention_wall_clock_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    expiry: ExpiryPolicy = IDLE_EXPIRY,
) -> DataFrame:
    """Replay the topic in real-time micro-batches, and return all updates emitted until the last state expires.

    Each delivery is released after the previous micro-batch completes. The timeout uses processing time, so the query
    takes at least that long and its output differs between runs.
    """
    run = QueryRun(spark, data_dir, work_dir)
    updates = run.log("updates", live.UPDATE_SCHEMA)
    options = run.options(trigger=timedelta(seconds=1))
    with run.deliveries(_TOPIC) as topic:
        with start_wall_clock(topic.stream, updates.append, options, expiry) as job:
            batch_id = -1
            for _ in topic.release():
                batch_id = job.wait_for_rows(after=batch_id)
            job.wait_for_empty_state()
        topic.clear_inbox()
    return updates.read()


def attention_window_publish_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish mean and total attention per 30-second window as keyed JSON, and return the latest message per key."""
    run = QueryRun(spark, data_dir, work_dir)
    topic = run.upserts("topic", windows.PUBLISHED, "product_id", "window_start")
    run.play(partial(windows.start_window_publisher, topic=topic.append), _TOPIC)
    return topic.read()


def attention_sliding_average_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain each product's average attention over a 5-minute window that slides every minute."""
    run = QueryRun(spark, data_dir, work_dir)
    averages = run.upserts(
        "points", windows.SLIDING_AVERAGE_SCHEMA, "product_id", "window_start"
    )
    run.play(partial(windows.start_sliding_average, points=averages.append), _TOPIC)
    return averages.read()


def active_products_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Emit each product once per 30-second window in which it has any activity."""
    run = QueryRun(spark, data_dir, work_dir)
    active_products = run.log("active", windows.ACTIVE_PRODUCT_SCHEMA)
    run.play(
        partial(windows.start_active_products, announcements=active_products.append),
        _TOPIC,
    )
    return active_products.read()


def attention_sessions_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sessionize each product's records by event time, with a 5-minute inactivity gap."""
    run = QueryRun(spark, data_dir, work_dir)
    sessions = run.snapshot("sessions", windows.SESSION_SCHEMA)
    run.play(partial(windows.start_sessions, sessions=sessions.replace), _TOPIC)
    return sessions.read()


def attention_without_denied_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain each product's running attention excluding denylisted senders, and report their contribution."""
    run = QueryRun(spark, data_dir, work_dir)
    products = run.upserts("products", windows.SPLIT_TOTALS_SCHEMA, "product_id")
    run.play(
        partial(
            windows.start_without_denied, denylist=run.entries, products=products.append
        ),
        _TOPIC,
    )
    return products.read()


def attention_during_bursts_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find the products a visitor interacts with during an access burst and in the minutes after it."""
    run = QueryRun(spark, data_dir, work_dir)
    matches = run.upserts(
        "matches", bursts.MATCH_SCHEMA, "user_id", "name", "window_start", "product_id"
    )
    run.play(
        partial(bursts.start_burst_matching, matches=matches.append),
        "access_lines",
        _TOPIC,
    )
    return matches.read()


def attention_curve_backfill(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill and store each product's current and running attention per 30-second event-time window."""
    run = QueryRun(spark, data_dir, work_dir)
    return run.store("curves", attention.compute_score_time_series(run.records()))


def attention_totals_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each product's latest and total attention, upserting one new delivery at a time."""
    run = QueryRun(spark, data_dir, work_dir)
    totals = attention.RunningTotals(spark, run.work.child("totals"))
    totals.load(run.records())
    return totals.read()


def attention_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten products by attention in each 5-minute window."""
    return attention.rank_top_products(Archive(spark, data_dir).records())


def attention_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose attention at least triples from one 5-minute window to the next."""
    return attention.detect_score_spikes(Archive(spark, data_dir).records())


def product_push_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products where one sender accounts for most records in a 5-minute window, and flag denylisted senders."""
    archive = Archive(spark, data_dir)
    return flag_denylisted(
        attention.detect_dominant_senders(archive.records()),
        archive.entries(),
        "sender",
        costly=True,
    )


def attention_rollup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store views, dwell time, bookmarks and purchases per product and hour, with subtotals."""
    run = QueryRun(spark, data_dir, work_dir)
    return run.store("report", attention.build_attention_cube(run.records()))


def approx_attention_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's median and upper score quantiles, which are robust to dwell time outliers."""
    return estimates.estimate_score_quantiles(Archive(spark, data_dir).records())
