"""Check physical query plans for scalability regressions."""

import re

import pytest

from streamguard.cluster import session_settings
from streamguard.plans.catalog import QUERIES
from tests.support import get_query_plan

# Maximum number of shuffles allowed for each query that runs as a single plan.
SHUFFLE_COUNTS = {
    "access_sliding_offenders": 1,
    "approx_attention_quantiles": 1,
    "attention_surges": 2,
    "attention_top_products": 2,
    "offender_streaks": 2,
    "access_rolling_peaks": 3,
    "denylist_hit_report": 3,
    "topic_offset_audit": 4,
}


@pytest.mark.parametrize("name", SHUFFLE_COUNTS)
def test_plan_preaggregates_limits_shuffles_and_avoids_python_udfs(
    spark, data_root, name
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_query_plan(QUERIES[name](spark, str(data_root / "sf0.001")))
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)
    assert plan.count("Exchange") <= SHUFFLE_COUNTS[name]
    assert "partial_" in plan.rpartition("Exchange")[2]


@pytest.mark.parametrize(
    "name, join",
    [("access_rolling_peaks", "LeftSemi"), ("visitor_sessions", "LeftAnti")],
)
def test_irrelevant_visitors_are_filtered_before_first_shuffle(
    spark, data_root, name, join
):
    assert (
        join
        in get_query_plan(QUERIES[name](spark, str(data_root / "sf0.001"))).rpartition(
            "Exchange hash"
        )[2]
    )


@pytest.mark.parametrize(
    "name, columns",
    [
        ("offender_streaks", "line:string,ts:timestamp"),
        ("attention_top_products", "msg_value:binary"),
        ("topic_offset_audit", "offset_no:bigint,partition_no:bigint"),
    ],
)
def test_feed_is_scanned_once_with_column_pruning(spark, data_root, name, columns):
    plan = get_query_plan(QUERIES[name](spark, str(data_root / "sf0.001")))
    assert re.findall("ReadSchema: struct<(.*)>", plan) == [columns]
