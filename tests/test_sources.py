"""Tests for file and JDBC denylists, streaming feed schemas and delivery staging."""

import pytest
from pyspark.errors import AnalysisException

from streamguard.sources import feeds, schemas
from streamguard.sources.deliveries import DeliveryStager, LateRowsError
from streamguard.sources.denylists import FolderDenylist, JdbcDenylist, TextDenylist
from tests.support import make_access_row, at, make_dataframe, rows_of


def test_text_denylist_reads_lines_verbatim(spark, tmp_path):
    (tmp_path / "list.txt").write_bytes(b" ann \r\n\n# bob\nann")
    assert rows_of(TextDenylist(spark, str(tmp_path)).read()) == [
        ("",),
        (" ann ",),
        ("# bob",),
        ("ann",),
    ]


def test_missing_denylist_raises_instead_of_failing_open(spark, tmp_path):
    with pytest.raises(AnalysisException):
        FolderDenylist(spark, str(tmp_path / "misspelt")).read()


def test_denylist_append_is_idempotent_per_receipt(spark, denylist, tmp_path):
    entries_df = make_dataframe(
        spark, schemas.DENYLIST_ENTRY_SCHEMA, [(2, "bob"), (2, "bob"), (1, "ann")]
    )
    for _ in range(2):
        denylist.append(entries_df, str(tmp_path / "receipt"))
    assert rows_of(denylist.read()) == [(1, "ann")] * 2 + [(2, "bob")] * 2


def test_folder_denylist_compaction_does_not_affect_concurrent_readers(spark, tmp_path):
    writer, reader = (FolderDenylist(spark, str(tmp_path)) for _ in range(2))
    entries = [(index, f"name{index}") for index in range(48)]
    for index, entry in enumerate(entries):
        before_append_df = reader.read()
        writer.append(
            make_dataframe(spark, schemas.DENYLIST_ENTRY_SCHEMA, [entry]),
            f"receipt{index}",
        )
        if index in (16, 31, 46):
            assert sorted(rows_of(before_append_df)) == entries[:index]
    FolderDenylist(spark, str(tmp_path)).append(
        make_dataframe(spark, schemas.DENYLIST_ENTRY_SCHEMA, entries[-1:]), "receipt47"
    )
    assert sorted(rows_of(reader.read())) == entries
    assert len(list(tmp_path.iterdir())) == 19


def test_jdbc_denylist_completes_partial_insert_on_retry(spark, database, tmp_path):
    options = {
        "url": database,
        "dbtable": "denied",
        "createTableColumnTypes": "who VARCHAR(50)",
    }
    denylist = JdbcDenylist(spark, options, "id", "who")
    entries_df = make_dataframe(
        spark, schemas.DENYLIST_ENTRY_SCHEMA, [(2, "bob"), (2, "bob"), (3, "cy")]
    )

    def overwrite_table(rows):
        make_dataframe(spark, "id bigint, who string", rows).write.format(
            "jdbc"
        ).options(**options).mode("overwrite").save()

    overwrite_table([])
    denylist.append(entries_df, str(tmp_path))
    overwrite_table([(2, "bob")])
    denylist.append(entries_df, str(tmp_path))
    assert rows_of(denylist.read()) == rows_of(entries_df)


def test_kafka_records_convert_to_messages_and_lines(spark):
    schema = (
        "key binary, value binary, partition bigint, offset bigint, timestamp timestamp"
    )
    messages_df = feeds.as_messages(
        make_dataframe(spark, schema, [(b"k", b"1 ann", 3, 9, at(1))])
    )
    assert (
        messages_df.dtypes == make_dataframe(spark, schemas.MESSAGE_SCHEMA, []).dtypes
    )
    assert rows_of(messages_df) == [(9, 3, b"k", b"1 ann", at(1))]
    assert rows_of(feeds.messages_as_lines(messages_df)) == [
        make_access_row("1 ann", 1)
    ]


def make_lines_df(spark, *offsets_seconds):
    return make_dataframe(
        spark,
        schemas.LINE_SCHEMA,
        [make_access_row("1 ann", offset) for offset in offsets_seconds],
    )


def starts(*offsets_seconds):
    return [int(at(offset).timestamp()) * 10**6 for offset in offsets_seconds]


def test_deliveries_are_released_oldest_first_and_exactly_once(spark, tmp_path):
    interrupted_stager = DeliveryStager(spark, str(tmp_path), schemas.LINE_SCHEMA)
    interrupted_stager.stage(make_lines_df(spark, 1800, 599.9, 600, 0), 0)
    assert [next(interrupted_stager.release())] == starts(0)
    next(interrupted_stager.flush())
    resumed_stager = DeliveryStager(spark, str(tmp_path), schemas.LINE_SCHEMA)
    assert list(resumed_stager.release(whole=True, hold_newest=True)) == starts(600)
    resumed_stager.stage(make_lines_df(spark, 601, 1801, 2400), 1)
    with pytest.raises(LateRowsError):
        next(resumed_stager.release(whole=True))
    assert list(resumed_stager.release(batch_bytes=1 << 20)) == starts(2400)
    released_df = spark.read.parquet(str(tmp_path / "inbox"), recursiveFileLookup=True)
    assert rows_of(released_df) == rows_of(
        make_lines_df(spark, 0, 599.9, 600, 601, 1800, 1801, 2400)
    )


def test_staged_files_are_sized_by_bytes_and_cleared_from_inbox_after_commit(
    spark, tmp_path
):
    stager = DeliveryStager(spark, str(tmp_path), schemas.LINE_SCHEMA)
    stager.stage(make_lines_df(spark, *range(1800)).repartition(40), 0)
    assert len(list(tmp_path.rglob("*.parquet"))) == 3
    for _ in stager.release():
        assert len(list((tmp_path / "inbox").rglob("*.parquet"))) == 1
        stager.clear_inbox()
    assert [
        path.relative_to(tmp_path).parts[0] for path in tmp_path.rglob("*.parquet")
    ] == ["played"]


def test_large_staged_file_is_read_as_multiple_partitions(spark, tmp_path):
    columns = (
        "sha2(string(id), 512) AS line",
        "timestamp_seconds(0) AS ts",
        "timestamp_seconds(0) AS arrived_at",
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "4")
    DeliveryStager(session, str(tmp_path), schemas.LINE_SCHEMA).stage(
        session.range(120_000).selectExpr(*columns), 0
    )
    (staged_file,) = tmp_path.rglob("*.parquet")
    partition_counts = rows_of(
        session.read.parquet(str(staged_file))
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert sum(row_count for _, row_count in partition_counts) == 120_000
    assert len(partition_counts) >= 3
