"""Test that results are unaffected by lost shuffle output or a stream failure between sink write and batch commit."""

import pytest
from pyspark.errors import StreamingQueryException

from streamguard.plans.catalog import QUERIES
from streamguard.sinks.tables import LogTable
from streamguard.sinks.upserts import CompactedLog
from streamguard.sources.deliveries import LateRowsError
from streamguard.sources.feeds import BATCH_BYTES_KEY
from tests.losses import losing_shuffles
from tests.queries import unruly
from tests.queries.expectations import assert_expected
from tests.support import append_rows


@pytest.mark.parametrize(
    "name",
    [
        "access_counts_append_stream",
        "attention_during_bursts_stream",
        "attention_idle_expiry_stream",
        "attention_publish_stream",
        "attention_without_denied_stream",
        "behavior_dedup_stream",
        "denylist_feedback_stream",
        "topic_mirror_stream",
    ],
)
def test_restart_after_failure_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch, name
):
    archive = append_rows(tmp_path / "archive", **unruly.generate_denylists(seed=2))
    work_dir = str(tmp_path / "work")
    for delivery in unruly.deliveries(seed=2):
        append_rows(tmp_path / "archive", **delivery)

    def inject_failure(append):
        def append_and_fail(table, rows, batch_id):
            append(table, rows, batch_id)
            if batch_id:
                raise OSError("the machine is gone")

        return append_and_fail

    session = spark.newSession()
    session.conf.set(BATCH_BYTES_KEY, "1")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the machine is gone"
    ):
        for table_cls in (LogTable, CompactedLog):
            patch.setattr(table_cls, "append", inject_failure(table_cls.append))
        QUERIES[name](session, archive, work_dir)
    assert_expected(name, QUERIES[name](session, archive, work_dir).toArrow(), archive)


@pytest.mark.parametrize(
    "name",
    [
        "alias_clusters",
        "attention_live_stream",
        "denylist_alias_spread",
        "denylist_feedback_stream",
    ],
)
def test_lost_shuffle_output_does_not_change_results(spark, tmp_path, name):
    archive = append_rows(tmp_path, **unruly.generate_denylists(seed=2))
    for delivery in unruly.deliveries(seed=2):
        append_rows(tmp_path, **delivery)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with losing_shuffles(session):
        result = QUERIES[name](session, archive).toArrow()
    assert_expected(name, result, archive)


def test_per_delivery_job_rejects_late_rows_for_processed_delivery(spark, tmp_path):
    early_rows, late_rows = unruly.cut(unruly.deliveries(seed=2)[0])
    QUERIES["access_alerts_update_stream"](
        spark, append_rows(tmp_path / "archive", **early_rows), str(tmp_path / "work")
    )
    with pytest.raises(LateRowsError):
        QUERIES["access_alerts_update_stream"](
            spark,
            append_rows(tmp_path / "archive", **late_rows),
            str(tmp_path / "work"),
        )
