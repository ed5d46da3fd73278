"""Validate running aggregates, as-of joins and ranking operators against reference results."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, shiftright

from streamguard.operators.ordered import as_of_join, running_aggregate
from streamguard.operators.ranking import compute_count_quantiles, top_n_per_group
from tests.support import assert_rows_equal, at, make_dataframe, get_query_plan, rows_of


def test_running_sum_matches_window_function(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", "a", None]), rng.choice([None, *range(-50, 50)]), n)
        for n in range(500)
    ]
    df = make_dataframe(spark, "key string, position bigint, n bigint", rows)
    expected_df = df.withColumn(
        "n", F.sum("n").over(Window.partitionBy("key").orderBy("position"))
    )
    assert_rows_equal(
        running_aggregate(
            df, ["key"], "n", F.sum, shiftright("position", 3), "position"
        ),
        rows_of(expected_df),
    )


def test_as_of_join_returns_latest_fact_at_or_before_probe_time(spark):
    facts = [
        ("a", None, 0),
        ("a", at(10), 1),
        ("a", at(11), None),
        ("a", at(500), 3),
        ("b", at(10), 4),
    ]
    expected = [
        ("a", at(9), 0),
        ("a", at(10), 1),
        ("a", at(499), None),
        ("a", at(9000), 3),
        ("b", at(9), None),
    ]
    probes_df = make_dataframe(
        spark, "key string, time timestamp", [row[:2] for row in expected]
    )
    facts_df = make_dataframe(spark, "key string, time timestamp, n bigint", facts)
    assert_rows_equal(as_of_join(probes_df, facts_df, ["key"], "time", "n"), expected)


def test_top_n_applies_partial_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(100).withColumn("key", col("id") % 2), ["key"], [desc("id")], 2
    )
    assert "2, Partial" in get_query_plan(top_df)
    assert rows_of(top_df) == [(96, 0, 2), (97, 1, 2), (98, 0, 1), (99, 1, 1)]


def test_count_quantiles_round_rank_up(spark):
    df = make_dataframe(
        spark, "key string, n bigint", [("a", n) for n in (1, 1, 2, 7, 9)] + [("b", 4)]
    )
    quantiles_df = compute_count_quantiles(
        df, ["key"], "n", {"low": 400, "median": 500, "high": 801}
    )
    assert rows_of(quantiles_df) == [("a", 5, 1, 2, 9), ("b", 1, 4, 4, 4)]
