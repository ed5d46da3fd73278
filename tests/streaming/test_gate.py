"""Tests for the streaming denylist filter and feedback job, across micro-batches and failures."""

import threading
import time
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from streamguard.sinks.tables import SnapshotTable
from streamguard.sources import schemas
from streamguard.sources.denylists import FolderDenylist, TextDenylist
from streamguard.streaming.feedback import start_feedback
from streamguard.streaming.gate import start_edited_filter, start_filter
from tests.support import (
    CollectingSink,
    FileStreamSource,
    make_access_row,
    at,
    make_access_burst,
    make_dataframe,
    rows_of,
)


@pytest.fixture
def list_folder(tmp_path):
    (tmp_path / "list").mkdir()
    (tmp_path / "list" / "first.txt").write_text("ann\n")
    return tmp_path / "list"


def test_new_denylist_file_applies_from_next_batch(
    spark, lines, sink, options, list_folder
):
    quarantine_sink = CollectingSink()
    batch = [make_access_row(line, 0) for line in ("1 ann", "2 bob", "bob")]
    read_denylist = TextDenylist(spark, str(list_folder)).read
    with start_filter(
        lines.stream, read_denylist, sink, replace(options, quarantine=quarantine_sink)
    ) as job:
        lines.send(batch, job)
        assert sink.take() == [(2, "bob")]
        (list_folder / "second.txt").write_text("bob\n")
        lines.send(batch, job)
    assert sink.take() == []
    assert quarantine_sink.take() == [(*make_access_row("bob", 0), "field_count")] * 2


def test_strict_filter_fails_on_invalid_line_without_output(
    spark, lines, sink, options, list_folder
):
    lines.send([make_access_row("2 bob", 0), make_access_row("x bob", 0)])
    job = start_filter(
        lines.stream,
        TextDenylist(spark, str(list_folder)).read,
        sink,
        replace(options, strict=True),
    )
    with pytest.raises(StreamingQueryException, match="x bob"):
        job.wait()
    assert sink.take() == []


def test_stop_waits_for_in_flight_batch(spark, lines, sink, options, list_folder):
    batch_started = threading.Event()

    def slow_sink(batch_df, batch_id):
        batch_started.set()
        time.sleep(0.5)
        sink(batch_df, batch_id)

    lines.send([make_access_row("2 bob", 0)])
    with start_filter(
        lines.stream, TextDenylist(spark, str(list_folder)).read, slow_sink, options
    ) as job:
        assert batch_started.wait(60)
    assert sink.take() == [(2, "bob")]
    assert not any(
        query.isActive or query.exception() for query in job.queries.values()
    )


def test_running_job_picks_up_denylist_changes(spark, lines, sink, options):
    entries_df, changes = (
        make_dataframe(spark, schemas.DENYLIST_ENTRY_SCHEMA, [(1, "ann")]),
        [],
    )

    def read_changes():
        return make_dataframe(spark, schemas.DENYLIST_CHANGE_SCHEMA, changes)

    with start_edited_filter(
        lines.stream, lambda: entries_df, read_changes, sink, options
    ) as job:
        lines.send([make_access_row("1 ann", 0), make_access_row("2 bob", 0)], job)
        changes += [
            (1, 1, "ann", "remove", at(1199)),
            (2, 2, "bob", "add", at(600)),
            (3, 2, "bob", "remove", at(1200)),
        ]
        lines.send([make_access_row("1 ann", 601), make_access_row("2 bob", 601)], job)
    assert sink.take() == [(2, "bob", at(0), at(0)), (1, "ann", at(601), at(600))]


def test_offender_is_denylisted_on_window_close_then_blocked(
    spark, lines, sink, options, denylist
):
    with start_feedback(lines.stream, denylist, sink, options) as job:
        lines.send(
            [
                *make_access_burst("1 ann", 0),
                *make_access_burst("2 bob", 0),
                *make_access_burst("3 cy", 0, count=9),
                make_access_row("4 di", 59.9),
            ],
            job,
        )
        assert sink.take() == []
        lines.send(
            [make_access_row("4 di", 60), make_access_row("1 ann", 9000, arrived=60)],
            job,
        )
        assert sink.take() == [(2, "bob", at(0), 10, at(0))]
        lines.send(
            [
                *make_access_burst("7 bob", 90),
                *make_access_burst("4 di", 90),
                make_access_row("3 cy", 1, 90),
                make_access_row("4 di", 600),
            ],
            job,
        )
        assert sink.take() == [(4, "di", at(90), 10, at(600))]
    assert rows_of(denylist.read()) == [(1, "ann"), (2, "bob"), (4, "di")]
    retained_counts_df = SnapshotTable(spark, options.checkpoint_of("counts")).read()
    assert (at(0),) not in rows_of(retained_counts_df.select("window_start"))


def test_offenders_are_denylisted_after_checkpoint_reset(
    spark, sink, options, denylist, tmp_path
):
    for hour, line in enumerate(["2 bob", "3 cy"]):
        lines = FileStreamSource(spark, tmp_path / f"lines-{hour}", schemas.LINE_SCHEMA)
        with start_feedback(lines.stream, denylist, sink, options) as job:
            lines.send(
                [
                    *make_access_burst(line, hour * 3600),
                    make_access_row("4 di", hour * 3600 + 60),
                ],
                job,
            )
        Path(options.checkpoint).rename(tmp_path / f"old-checkpoint-{hour}")
    assert rows_of(denylist.read()) == [(1, "ann"), (2, "bob"), (3, "cy")]


def test_batch_retry_after_denylist_write_is_idempotent(lines, sink, options, denylist):
    def fail_on_offenders(offenders_df, batch_id):
        assert offenders_df.isEmpty()

    with start_feedback(lines.stream, denylist, fail_on_offenders, options) as job:
        lines.send(make_access_burst("2 bob", 0, count=6), job)
        with pytest.raises(StreamingQueryException):
            lines.send(
                [
                    *make_access_burst("2 bob", 1, count=6),
                    *make_access_burst("2 bob", 60),
                ],
                job,
            )
    assert (2, "bob") in rows_of(denylist.read())

    with start_feedback(lines.stream, denylist, sink, options) as job:
        job.catch_up()
        lines.send([make_access_row("4 di", 120)], job)
    assert sink.take() == [(2, "bob", at(0), 12, at(0)), (2, "bob", at(60), 10, at(0))]
    assert rows_of(denylist.read()) == [(1, "ann"), (2, "bob"), (2, "bob")]


def test_directory_count_stays_bounded_across_batches_and_restart(
    spark, lines, sink, options, tmp_path
):
    (denylist_dir := tmp_path / "denylist").mkdir()
    for minutes in (range(48), range(48, 50)):
        denylist = FolderDenylist(spark, str(denylist_dir))
        with start_feedback(lines.stream, denylist, sink, options) as job:
            for minute in minutes:
                lines.send(
                    [
                        *make_access_burst(f"{minute} bot{minute}", 60 * minute),
                        make_access_row("99 di", 60 * minute + 60),
                    ],
                    job,
                )
    assert sorted(rows_of(denylist.read())) == [
        (minute, f"bot{minute}") for minute in range(50)
    ]
    directories = (
        denylist_dir,
        Path(options.checkpoint_of("receipts")),
        Path(options.checkpoint_of("counts")),
    )
    assert [len(list(directory.iterdir())) for directory in directories] == [21, 2, 5]
