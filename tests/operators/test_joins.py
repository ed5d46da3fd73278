"""Verify that lookups return the same rows with broadcast joins and salted shuffle joins."""

import pytest
from pyspark.sql.functions import spark_partition_id

from streamguard.cluster import session_settings
from streamguard.operators.joins import (
    BROADCAST_LIMIT_KEY,
    lookup_join,
    materialize,
    measure_size,
)
from streamguard.operators.screening import drop_denylisted, flag_denylisted
from streamguard.streaming.runtime import OutputSpec, start
from tests.support import (
    CollectingSink,
    FileStreamSource,
    assert_rows_equal,
    make_dataframe,
    get_query_plan,
    rows_of,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(params=[{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"])
def either_way(request, spark):
    with session_settings(spark, request.param):
        yield spark


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_standard_join(either_way, how):
    df = make_dataframe(
        either_way,
        "key string, n bigint",
        [("hot", 1)] * 50 + [("a", 2), ("b", 3), (None, 4)],
    ).repartition(5)
    lookup_df = make_dataframe(
        either_way,
        "key string, m bigint",
        [("hot", 1), ("hot", 1), ("a", 5), ("c", 6), (None, 7)],
    )
    assert_rows_equal(
        lookup_join(df, measure_size(lookup_df), "key", how),
        rows_of(df.join(lookup_df, "key", how)),
    )


def test_measured_size_determines_join_strategy(spark):
    df = spark.range(10).selectExpr("string(id) AS key")
    lookup_table = materialize(
        spark.range(100).selectExpr("repeat('x', 1000) || id AS key")
    )
    assert lookup_table.count == 100 and 100_000 < lookup_table.size < 120_000
    with session_settings(spark, {BROADCAST_LIMIT_KEY: "100000"}):
        assert "_salt" in get_query_plan(lookup_join(df, lookup_table, "key"))
    assert "BroadcastHashJoin" in get_query_plan(lookup_join(df, lookup_table, "key"))


@pytest.mark.parametrize(
    "columns",
    [["if(id % 3 = 0, 0, id) AS key"], ["if(id < 30000, 0, id) AS key", "id"]],
    ids=["copies", "adjacent"],
)
def test_hot_key_is_distributed_across_partitions(spark, columns):
    skewed_df = spark.range(0, 90_000, 1, 64).selectExpr(*columns)
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, NO_BROADCAST_CONF | settings):
        joined_df = lookup_join(
            skewed_df, measure_size(spark.range(90_000).toDF("key")), "key"
        )
        partition_sizes = [
            count
            for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 9_000


def test_denylist_matches_exact_names_and_never_nulls(either_way):
    accesses_df = make_dataframe(
        either_way, "name string", [("x",), ("x",), ("X",), ("x ",), (None,)]
    )
    denylist_df = make_dataframe(
        either_way, "black_name string", [("x",), ("x",), (None,)]
    )
    assert rows_of(drop_denylisted(accesses_df, denylist_df)) == [
        (None,),
        ("X",),
        ("x ",),
    ]
    assert (
        rows_of(flag_denylisted(accesses_df, denylist_df).filter("listed"))
        == [("x", True)] * 2
    )
    assert drop_denylisted(accesses_df, denylist_df.limit(0)).count() == 5


def test_denylist_filters_streaming_dataframe(either_way, tmp_path, options):
    source = FileStreamSource(either_way, tmp_path / "feed", "name string")
    sink = CollectingSink()
    allowed_df = drop_denylisted(
        source.stream,
        make_dataframe(either_way, "black_name string", [("x",), ("x",), (None,)]),
    )
    with start(options, OutputSpec("passed", allowed_df, sink)) as job:
        source.send([("x",), ("y",), ("y",), (None,)], job)
    assert sink.take() == [(None,), ("y",), ("y",)]
