"""Tests for batch jobs, covering reruns, non-default settings and extreme values."""

import random
import re
from datetime import timedelta
from itertools import pairwise

import pytest

from streamguard.batch import attention, bans, feed_health, rates
from streamguard.batch.denylist_upkeep import EDITABLE_DENYLIST_SCHEMA, EditableDenylist
from streamguard.operators.parsing import parse_valid_accesses, parse_valid_records
from streamguard.settings import RateLimit
from streamguard.sinks.folders import AtomicFolder
from streamguard.sinks.tables import SnapshotTable
from streamguard.sources import schemas
from streamguard.sources.denylists import JdbcDenylist
from tests.support import (
    make_access_row,
    at,
    make_access_burst,
    make_dataframe,
    make_topic_rows,
    get_query_plan,
    make_record,
    rows_of,
)


def make_accesses_df(spark, rows):
    return parse_valid_accesses(make_dataframe(spark, schemas.LINE_SCHEMA, rows))


def make_records_df(spark, records):
    return parse_valid_records(
        make_dataframe(spark, schemas.MESSAGE_SCHEMA, make_topic_rows(records))
    )


def test_add_offenders_to_denylist_is_idempotent(spark, denylist, tmp_path):
    accesses_df = make_accesses_df(
        spark,
        [
            *make_access_burst("1 ann", 0),
            *make_access_burst("2 bob", 0),
            *make_access_burst("2 bob", 60),
            *make_access_burst("3 bob", 0),
        ],
    )
    for _ in range(2):
        bans.add_offenders_to_denylist(accesses_df, denylist, str(tmp_path / "journal"))
    assert rows_of(denylist.read()) == [(1, "ann"), (2, "bob"), (3, "bob")]


def test_rerun_completes_partial_denylist_write(spark, database, tmp_path, monkeypatch):
    def insert_one_row_and_fail(entries_df, receipt):
        AtomicFolder(spark, receipt).publish(
            "wanted", entries_df.select("black_id", "black_name")
        )
        make_dataframe(spark, schemas.DENYLIST_ENTRY_SCHEMA, [(2, "bob")]).write.jdbc(
            database, "denied", "append"
        )
        raise OSError("the connection is gone")

    writer = make_dataframe(spark, schemas.DENYLIST_ENTRY_SCHEMA, []).write.option(
        "createTableColumnTypes", "black_name VARCHAR(50)"
    )
    writer.jdbc(database, "denied")
    denylist = JdbcDenylist(spark, {"url": database, "dbtable": "denied"})
    accesses_df = make_accesses_df(
        spark, [*make_access_burst("2 bob", 0), *make_access_burst("3 bob", 0)]
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(denylist, "append", insert_one_row_and_fail)
        bans.add_offenders_to_denylist(accesses_df, denylist, str(tmp_path))
    bans.add_offenders_to_denylist(accesses_df, denylist, str(tmp_path))
    assert rows_of(denylist.read()) == [(2, "bob"), (3, "bob")]


def test_out_of_order_change_does_not_undo_removal(spark, tmp_path):
    denylist = EditableDenylist(
        SnapshotTable(spark, str(tmp_path), EDITABLE_DENYLIST_SCHEMA)
    )
    denylist.start_from(
        make_dataframe(spark, schemas.DENYLIST_ENTRY_SCHEMA, [(1, "ann"), (2, "bob")])
    )
    denylist.apply(
        make_dataframe(
            spark,
            schemas.DENYLIST_CHANGE_SCHEMA,
            [(1, 1, "ann", "remove", at(9)), (2, None, "bob", "add", at(9))],
        )
    )
    invalid_df = denylist.apply(
        make_dataframe(
            spark,
            schemas.DENYLIST_CHANGE_SCHEMA,
            [(3, 1, "ann", "add", at(8)), (4, 3, "cy", "ADD", at(8))],
        )
    )
    assert rows_of(denylist.read()) == [("bob", None, at(9))]
    assert rows_of(invalid_df) == [(4, 3, "cy", "ADD", at(8), "bad_kind")]


def test_running_totals_load_incrementally_and_idempotently(spark, tmp_path):
    first_batch = [make_record("p", 1, 5), make_record("q", 8, 5)]
    second_batch = [make_record("p", 2, 0, arrived=600)]
    for batch in (
        first_batch[:1],
        first_batch,
        second_batch,
        second_batch,
        first_batch + second_batch,
    ):
        totals = attention.RunningTotals(spark, str(tmp_path))
        totals.load(make_records_df(spark, batch))
    assert rows_of(totals.read()) == [
        ("p", at(600), 2, 3, 2, at(5)),
        ("q", at(0), 8, 8, 1, at(5)),
    ]
    latest_dir = max(tmp_path.iterdir())
    assert rows_of(spark.read.parquet(str(latest_dir)).select("product_id")) == [("p",)]


def test_spike_detection_compares_adjacent_windows_as_decimals(spark):
    scores = [
        ("exact", 0.1, 0),
        ("exact", 0.3, 300),
        ("gap", 1, 0),
        ("gap", 9, 600),
        ("zero", 0, 0),
        ("zero", 9, 300),
    ]
    scores += [("huge", 1e40, 0), ("huge", 4e40, 300)]
    spikes_df = attention.detect_score_spikes(
        make_records_df(spark, [make_record(*score) for score in scores])
    )
    assert rows_of(spikes_df.select("product_id")) == [("exact",), ("huge",)]


def test_continuously_active_visitor_is_banned_again_after_ban_expires(spark):
    accesses_df = make_accesses_df(
        spark, [make_access_row("1 ann", second) for second in range(0, 100, 5)]
    )
    empty_denylist_df = make_dataframe(spark, schemas.DENYLIST_ENTRY_SCHEMA, [])
    rate_limit = RateLimit(limit=2, window=timedelta(seconds=10))
    assert rows_of(
        bans.compute_temporary_bans(
            accesses_df, empty_denylist_df, rate_limit, length=timedelta(seconds=30)
        )
    ) == [
        ("ann", at(10), at(40), 1, 6),
        ("ann", at(50), at(80), 2, 6),
        ("ann", at(90), at(120), 3, 2),
    ]
    with pytest.raises(ValueError):
        bans.compute_temporary_bans(
            accesses_df, empty_denylist_df, rate_limit, length=timedelta(seconds=15)
        )


def test_sliding_windows_and_rolling_peaks_detect_burst_across_window_boundary(spark):
    accesses_df = make_accesses_df(spark, make_access_burst("1 ann", 29.5))
    offenders_df = rates.find_sliding_window_offenders(
        accesses_df, slide=timedelta(seconds=15), offset=timedelta(0)
    )
    assert rows_of(offenders_df) == [(1, "ann", at(15), at(45), 10)]
    assert rows_of(rates.find_rolling_peaks(accesses_df)) == [
        (1, "ann", 10, at(30.4), 5, True)
    ]


@pytest.mark.parametrize(
    "count, lengths",
    [(10**7, (5, 30, 60)), (10**8, (5, 30, 60)), (10**7, range(1, 61))],
)
def test_rate_limit_sweep_bounds_rows_per_partition(spark, count, lengths):
    accesses_df = spark.range(count).selectExpr(
        "id AS user_id", "string(id) AS name", "timestamp_seconds(id) AS ts"
    )
    plan = get_query_plan(
        rates.sweep_rate_limits(
            accesses_df,
            make_dataframe(spark, schemas.DENYLIST_ENTRY_SCHEMA, []),
            lengths,
        )
    )
    ((num_partitions, shuffle_origin),) = re.findall(
        r"hashpartitioning\(user_id#\w+, name#\w+, (\d+)\), (\w+)", plan
    )
    assert count * len(lengths) / int(num_partitions) <= 1_000_000
    # AQE may coalesce the partitions of a shuffle with any other origin.
    assert shuffle_origin == "REPARTITION_BY_NUM"


def test_offset_audit_detects_gaps_of_any_size(spark):
    rng = random.Random(1)
    boundaries = (-(2**40), -64, 0, 64, 2**20, 2**21, 2**40, 2**61)
    offsets = [
        boundary + rng.randrange(-70, 70) for boundary in boundaries for _ in range(150)
    ]
    distinct_offsets = sorted(set(offsets))
    gaps = [
        current - previous - 1
        for previous, current in pairwise(distinct_offsets)
        if current - previous > 1
    ]
    rows = [(0, offset) for offset in offsets] + [(1, 0), (1, 63), (2, 5), (2, 5)]
    assert rows_of(
        feed_health.audit_offsets(
            make_dataframe(spark, "partition_no bigint, offset_no bigint", rows)
        )
    ) == [
        (
            0,
            distinct_offsets[0],
            distinct_offsets[-1],
            len(distinct_offsets),
            len(offsets) - len(distinct_offsets),
            len(gaps),
            sum(gaps),
            max(gaps),
        ),
        (1, 0, 63, 2, 0, 1, 62, 62),
        (2, 5, 5, 1, 1, 0, 0, 0),
    ]
