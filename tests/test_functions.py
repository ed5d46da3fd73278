"""Tests for time arithmetic and message serialization."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import timestamp_seconds, window

from streamguard.cluster import session_settings
from streamguard.functions.payload import build_attention_message
from streamguard.functions.time import window_start
from streamguard.settings import ExpiryPolicy, RateLimit
from tests.support import make_dataframe, rows_of


def test_window_start_matches_spark_window_before_and_after_epoch(spark):
    timestamps_df = spark.range(-100, 100).select(timestamp_seconds("id").alias("time"))
    window_start_col = window_start("time", timedelta(seconds=30), timedelta(seconds=7))
    comparison_df = timestamps_df.select(
        window_start_col, window("time", "30 seconds", "30 seconds", "7 seconds").start
    )
    assert all(actual == expected for actual, expected in rows_of(comparison_df))


@pytest.mark.parametrize("zone", ["UTC", "America/St_Johns"])
def test_attention_message_serialization(spark, zone):
    row = ('商品 "3"\\', datetime(2018, 6, 7, 13, 2, tzinfo=timezone.utc), 8.25, 10.5)
    metrics_df = make_dataframe(
        spark,
        "product_id string, window_start timestamp, total double, last double",
        [row],
    )
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        key, value = metrics_df.select(
            *build_attention_message(timedelta(minutes=30), "total", "last").values()
        ).first()
    assert (
        key
        == r'{"window":"[2018-06-07 13:02:00, 2018-06-07 13:32:00]","key":"商品 \"3\"\\"}'
    )
    assert value == key[:-1] + ',"avg":"8.25","now":"10.5"}'


def test_rate_limit_and_expiry_policy_reject_zero_duration():
    with pytest.raises(ValueError):
        RateLimit(window=timedelta(0))
    with pytest.raises(ValueError):
        ExpiryPolicy(timedelta(0))
