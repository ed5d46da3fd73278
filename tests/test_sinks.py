"""Tests for idempotent and atomic table writes and for complete delivery to external sinks."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from streamguard.sinks import external
from streamguard.sinks.tables import LogTable, SnapshotTable
from streamguard.sinks.upserts import UpsertTable
from tests.support import CollectingSink, make_dataframe, rows_of, count_scanned_rows

SCHEMA = "key string, n bigint"


def test_append_is_idempotent_and_skips_empty_batches(spark, tmp_path):
    log_table = LogTable(spark, str(tmp_path / "log"), SCHEMA)
    upsert_table = UpsertTable(spark, f"{tmp_path}/t", SCHEMA, ["key"])
    assert rows_of(log_table.read()) == rows_of(upsert_table.read()) == []
    for batch_id, rows in [
        (0, [("a", 1), (None, 1)]),
        (1, [("a", 2)]),
        (1, [("a", 2)]),
        (2, []),
        (10, [(None, None)]),
    ]:
        external.fan_out(log_table.append, upsert_table.append)(
            make_dataframe(spark, SCHEMA, rows), batch_id
        )
    assert (
        log_table.read().count() == 4 and len(list((tmp_path / "log").iterdir())) == 3
    )
    assert rows_of(upsert_table.read()) == [(None, None), ("a", 2)]


def test_upsert_table_compacts_across_restart_without_rewriting_large_partition(
    spark, tmp_path
):
    def open_table():
        return UpsertTable(spark, str(tmp_path), SCHEMA, ["key"], removed=col("n") < 0)

    table = open_table()
    table.append(
        spark.range(0, 500_000, 1, 2).selectExpr("string(id) AS key", "0L AS n"), 0
    )
    for version in range(1, 51):
        table = open_table() if version == 25 else table
        table.append(
            make_dataframe(
                spark,
                SCHEMA,
                [("9", -1) if version == 3 else (str(version % 2), version)],
            ),
            version,
        )
    assert len(list(tmp_path.iterdir())) < 16 and (tmp_path / "versions=0-0").exists()
    assert table.read().count() == 499_999
    matched_df = table.rows_of(
        make_dataframe(spark, "key string", [("1",), ("9",), ("new",)]), before=51
    )
    assert (
        matched_df.collect() == [("1", 49)] and count_scanned_rows(matched_df) < 150_000
    )


def test_failed_write_leaves_snapshot_unchanged(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises(PySparkException, match="last row"):
        table.replace(
            spark.range(100).filter(
                when(col("id") < 99, True).otherwise(raise_error("last row"))
            )
        )
    assert rows_of(table.read()) == [(0,), (1,)]
    assert [child.name for child in tmp_path.iterdir()] == ["version=0"]


def test_snapshot_removes_only_its_own_outdated_versions(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path)).replace(spark.range(1))
    table = SnapshotTable(spark, str(tmp_path), keep=1)
    for num_rows in (2, 3):
        table.replace(spark.range(num_rows))
    assert sorted(child.name for child in tmp_path.iterdir()) == [
        "version=0",
        "version=2",
    ]
    assert table.read().count() == 3


def test_fan_out_writes_same_rows_to_all_sinks(spark, capsys):
    first_sink = CollectingSink()
    second_sink = CollectingSink()
    external.fan_out(first_sink, second_sink, external.console_sink())(
        spark.range(30).selectExpr("repeat(uuid(), 2) AS text"), 7
    )
    assert (
        first_sink.batches == second_sink.batches and len(first_sink.batches[7]) == 30
    )
    stdout = capsys.readouterr().out
    assert (
        "Batch 7: 30 rows" in stdout
        and sum(text in stdout for (text,) in first_sink.batches[7]) == 30
    )


def test_console_sink_respects_max_rows(spark, capsys):
    external.console_sink(max_rows=2)(
        spark.range(0, 50, 1, 1).selectExpr("id", "NULL AS nothing"), 0
    )
    assert capsys.readouterr().out.splitlines() == [
        "Batch 0: 50 rows",
        "id | nothing",
        "0 | NULL",
        "1 | NULL",
    ]


def test_to_kafka_records_preserves_messages_and_serializes_other_rows_as_json(spark):
    messages_df = make_dataframe(
        spark, "n bigint, msg_key string, msg_value string", [(1, "é", "v")]
    )
    assert rows_of(external.to_kafka_records(messages_df)) == [("é".encode(), b"v")]
    assert rows_of(
        external.to_kafka_records(make_dataframe(spark, SCHEMA, [("a", 1)]))
    ) == [(None, b'{"key":"a","n":1}')]


@pytest.mark.parametrize(
    "replace, expected", [(False, [("a", 1), ("b", 2)]), (True, [("b", 2)])]
)
def test_jdbc_sink_appends_or_overwrites_batches(spark, database, replace, expected):
    options = {"url": database, "dbtable": "results"}
    for batch_id, row in enumerate([("a", 1), ("b", 2)]):
        external.jdbc_sink(options, replace)(
            make_dataframe(spark, SCHEMA, [row]), batch_id
        )
    assert rows_of(spark.read.format("jdbc").options(**options).load()) == expected
