"""Tests for late data handling and state retention in the streaming access count jobs."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from streamguard.sources import schemas
from streamguard.streaming import rates
from tests.support import (
    make_access_row,
    make_access_burst,
    make_dataframe,
    count_state_rows,
)

BATCHES = [
    make_access_burst("1 ann", 0),
    [make_access_row("2 bob", 59)],
    [make_access_row("2 bob", 60)],
    [make_access_row("1 ann", 3, arrived=61)],
]


def counts_after_each_batch(job, lines, sink, column_index):
    for batch in BATCHES:
        lines.send(batch, job)
        yield [row[column_index] for row in sink.take()]


def test_final_count_is_emitted_once_on_window_close(lines, sink, options):
    with rates.start_final_counts(lines.stream, sink, options) as job:
        assert list(counts_after_each_batch(job, lines, sink, 3)) == [[], [], [10], []]
        assert count_state_rows(job) == 2


def test_pre_epoch_windows_close(lines, sink, options):
    with rates.start_final_counts(lines.stream, sink, options) as job:
        lines.send(
            [*make_access_burst("1 ann", -3e9), make_access_row("2 bob", -3e9 + 60)],
            job,
        )
    assert [row[3] for row in sink.take()] == [10]


def test_alerts_fire_immediately_and_ignore_rows_for_closed_windows(
    lines, sink, options
):
    with rates.start_alerts(lines.stream, sink, options) as job:
        assert list(counts_after_each_batch(job, lines, sink, 3)) == [[10], [], [], []]
        assert count_state_rows(job) == 2


def test_board_emits_full_result_each_batch_and_counts_late_rows(
    spark, lines, sink, options
):
    with rates.start_board(
        lines.stream,
        lambda: make_dataframe(spark, schemas.DENYLIST_ENTRY_SCHEMA, []),
        sink,
        options,
    ) as job:
        assert list(counts_after_each_batch(job, lines, sink, 3)) == [
            [10],
            [10],
            [10],
            [11],
        ]


def test_heavy_hitters_are_retained_when_cardinality_exceeds_state_capacity(
    lines, sink, options
):
    for batch_id in range(2):
        names = (
            ["heavy"] * 200
            + ["light"] * 100
            + [f"once{batch_id}-{index}" for index in range(39_700)]
        )
        with rates.start_heavy_names(lines.stream, sink, options) as job:
            lines.send([make_access_row(f"1 {name}", 0) for name in names], job)
            assert count_state_rows(job) == 1
    assert sink.batches[1] == [("heavy", pytest.approx(400, abs=80), 80_000)]


def test_quarantine_sink_failure_stops_all_queries(lines, sink, options):
    def failing_sink(batch_df, batch_id):
        raise OSError("no space left")

    lines.send([make_access_row("nonsense", 0)])
    job = rates.start_alerts(
        lines.stream, sink, replace(options, quarantine=failing_sink)
    )
    with pytest.raises(StreamingQueryException, match="no space left"):
        job.wait()
    assert not any(query.isActive for query in job.queries.values())
