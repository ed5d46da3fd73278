"""Test product attention streams across micro-batches, restarts and state timeouts."""

import time
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from streamguard.settings import ExpiryPolicy
from streamguard.sources import schemas
from streamguard.streaming import attention, attention_windows
from streamguard.streaming.bursts import start_burst_matching
from streamguard.streaming.wall_clock import start_wall_clock
from tests.support import (
    at,
    make_access_burst,
    make_dataframe,
    make_topic_rows,
    make_record,
    rows_of,
    count_state_rows,
)


def test_state_expires_only_if_never_updated(spark, topic, sink, options):
    with attention.start_live(topic.stream, sink, options) as job:
        topic.send(
            make_topic_rows([make_record("once", 1, 0), make_record("twice", 2, 1)]),
            job,
        )
        topic.send(make_topic_rows([make_record("twice", 3, -99, arrived=34)]), job)
        assert sink.batches[1] == [("twice", at(30), 3, 5, at(1), False)]
        topic.send(make_topic_rows([make_record("twice", 4, 900)]), job)
        assert sink.batches[2] == [
            ("once", at(30), 0, 0, None, True),
            ("twice", at(900), 4, 9, at(1), False),
        ]
        assert rows_of(
            attention.read_live_summaries(spark, options).select("product_id")
        ) == [("twice",)]
        topic.send(make_topic_rows([make_record("once", 7, 901)]), job)
        assert sink.batches[3] == [("once", at(900), 7, 7, at(901), False)]


def test_partial_tick_resumes_after_restart_and_late_record_is_counted(
    topic, sink, options
):
    for batch in (
        [make_record("p", 1, 11)],
        [make_record("p", 2, 10, arrived=12)],
        [make_record("p", 4, 15)],
        [make_record("p", 8, 2)],
    ):
        with attention.start_live(topic.stream, sink, options) as job:
            topic.send(make_topic_rows(batch), job)
    assert [row[1:5] for row in sink.take()] == [
        (at(10), 1, 1, at(11)),
        (at(10), 3, 3, at(10)),
        (at(15), 4, 7, at(10)),
        (at(15), 12, 15, at(10)),
    ]


def test_small_batch_writes_only_updated_and_expired_states(
    spark, topic, sink, options
):
    retained_records = [
        make_record(f"kept{number}", 1, seconds)
        for number in range(5000)
        for seconds in (0, 5)
    ]
    with attention.start_live(topic.stream, sink, options) as job:
        topic.send(make_topic_rows([*retained_records, make_record("once", 1, 5)]), job)
        topic.send(make_topic_rows([make_record("kept7", 1, 100)]), job)
    state_delta_df = spark.read.parquet(options.checkpoint_of("states/versions=1-1"))
    assert rows_of(state_delta_df.select("product_id").distinct()) == [
        ("kept7",),
        ("once",),
    ]
    assert attention.read_live_summaries(spark, options).count() == 5000


def test_split_tick_is_published_once_and_final_tick_is_flushed_on_finish(
    topic, sink, options
):
    for batch in (
        [make_record("p", 1, 10), make_record("q", 5, 11)],
        [make_record("p", 2, 12)],
        [make_record("r", 4, 15)],
    ):
        with attention.start_publisher(topic.stream, sink, options) as job:
            topic.send(make_topic_rows(batch), job)
    assert [(row[0], row[3]) for row in sink.take()] == [("p", 3), ("q", 5)]
    for _ in range(2):
        attention.start_publisher(topic.stream, sink, options).finish()
    topic.send(make_topic_rows([make_record("s", 6, 20)]))
    attention.start_publisher(topic.stream, sink, options).finish()
    assert [(row[0], row[3]) for row in sink.take()] == [("r", 4), ("s", 6)]


def test_denylist_update_takes_effect_in_next_batch(
    spark, topic, sink, options, denylist, tmp_path
):
    with attention_windows.start_without_denied(
        topic.stream, denylist.read, sink, options
    ) as job:
        topic.send(
            make_topic_rows(
                [make_record("p", 1, 0, sender="bob"), make_record("q", 1, 0)]
            ),
            job,
        )
        denylist.append(
            make_dataframe(spark, schemas.DENYLIST_ENTRY_SCHEMA, [(2, "bob")]),
            str(tmp_path / "receipt"),
        )
        topic.send(make_topic_rows([make_record("p", 2, 1, sender="bob")]), job)
    assert sink.batches[1] == [("p", 1, 1, 1, 2)]


def test_renewed_state_expires_once_after_idle_timeout(topic, sink, options):
    with attention.start_idle_expiry(topic.stream, sink, options) as job:
        topic.send(
            make_topic_rows(
                [
                    make_record("p", 1, 0),
                    make_record("p", 2, 300),
                    make_record("other", 1, 604),
                ]
            ),
            job,
        )
        assert sink.take() == []
        for seconds in (605, 610):
            topic.send(make_topic_rows([make_record("other", 1, seconds)]), job)
    assert sink.take() == [("p", at(0), at(300), 2, 3, at(0), True, True)]


@pytest.mark.parametrize(
    "renew, ending", [(False, {"once"}), (True, {"once", "twice"})]
)
def test_wall_clock_timeout_expires_state_on_idle_topic(
    topic, sink, options, renew, ending
):
    def get_expired_products():
        return {
            row[0] for rows in list(sink.batches.values()) for row in rows if row[-1]
        }

    def send_more_during_first_batch(batch_df, batch_id):
        sink(batch_df, batch_id)
        if batch_id == 0:
            topic.send(
                make_topic_rows([make_record("twice", 2, 0), make_record("once", 1, 0)])
            )

    topic.send(
        make_topic_rows([make_record("twice", 1, 5), make_record("twice", 4, 6)])
    )
    expiry = ExpiryPolicy(timedelta(milliseconds=300), renew)
    deadline = time.monotonic() + 60
    with start_wall_clock(topic.stream, send_more_during_first_batch, options, expiry):
        while not get_expired_products() and time.monotonic() < deadline:
            time.sleep(0.1)
    assert get_expired_products() == ending
    assert [row[2:] for row in sink.batches[1]] == [
        (1, 1, at(0), False),
        (2, 7, at(5), False),
    ]


@pytest.mark.parametrize("renew", [False, True])
def test_products_share_wall_clock_state_rows_but_expire_independently(
    topic, sink, options, renew
):
    def run_once(products, score, timeout):
        topic.send(
            make_topic_rows(make_record(product, score, score) for product in products)
        )
        job = start_wall_clock(
            topic.stream,
            sink,
            replace(options, trigger=None),
            ExpiryPolicy(timeout, renew),
        )
        job.wait()
        assert count_state_rows(job) <= 512
        return [(row[0], *row[2:]) for row in sink.take()]

    def make_expected_rows(products, *values):
        return [(product, *values) for product in sorted(products)]

    repeated, short_lived, long_lived = (
        [f"{prefix}\0{number}" for number in range(600)]
        for prefix in ("again", "brief", "lasting")
    )
    long_timeout = timedelta(hours=1)
    short_timeout = timedelta(milliseconds=1)
    assert run_once(long_lived, 1, long_timeout) == make_expected_rows(
        long_lived, 1, 1, at(1), False
    )
    assert run_once(repeated + short_lived, 2, short_timeout) == make_expected_rows(
        repeated + short_lived, 2, 2, at(2), False
    )
    assert run_once(repeated, 4, short_timeout) == make_expected_rows(
        repeated, 4, 6, at(2), False
    ) + make_expected_rows(short_lived, 0, 0, None, True)
    assert run_once([short_lived[0], long_lived[0]], 8, long_timeout) == [
        *make_expected_rows(repeated if renew else [], 0, 0, None, True),
        (short_lived[0], 8, 8, at(8), False),
        (long_lived[0], 8, 9, at(1), False),
    ]


def test_late_record_merges_two_sessions(topic, sink, options):
    with attention_windows.start_sessions(topic.stream, sink, options) as job:
        topic.send(
            make_topic_rows([make_record("p", 1, 0), make_record("p", 2, 600)]), job
        )
        assert len(sink.take()) == 2
        topic.send(make_topic_rows([make_record("p", 6, 300, arrived=9000)]), job)
    assert sink.take() == [("p", at(0), at(900), 3, 9, 3)]


@pytest.mark.parametrize("records_first", [False, True])
def test_bursts_match_records_regardless_of_arrival_order(
    lines, topic, sink, options, records_first
):
    records = make_topic_rows(
        make_record("p", 2, seconds, sender="ann")
        for seconds in (29.999, 30, 329.999, 330)
    )
    steps = [
        (lines, make_access_burst("1 ann", 40, count=5)),
        (lines, make_access_burst("1 ann", 50, count=5)),
        (topic, records),
    ]
    with start_burst_matching(lines.stream, topic.stream, sink, options) as job:
        for source, rows in reversed(steps) if records_first else steps:
            source.send(rows, job)
        assert count_state_rows(job) == 1
    assert sink.take() == [(1, "ann", at(30), "p", 2, 4)]


def test_late_record_matches_burst_in_compacted_log(lines, topic, sink, options):
    with start_burst_matching(lines.stream, topic.stream, sink, options) as job:
        lines.send(
            [
                row
                for hour in range(9)
                for row in make_access_burst("1 ann", 3600 * hour + 280)
            ],
            job,
        )
        for hour in (*range(9), 0):
            topic.send(
                make_topic_rows([make_record("p", 2, 3600 * hour + 400, sender="ann")]),
                job,
            )
    assert sink.batches[10] == [(1, "ann", at(270), "p", 2, 4)]
    assert len(list(Path(options.checkpoint_of("cells")).iterdir())) == 4
