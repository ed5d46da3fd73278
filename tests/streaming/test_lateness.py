"""Tests for the optional lateness threshold, which evicts state in jobs that otherwise accept all late rows."""

from datetime import timedelta

import pytest

from streamguard.streaming import attention_windows, topics, words
from tests.support import (
    make_access_row,
    at,
    make_topic_rows,
    make_record,
    count_state_rows,
)

MINUTE = timedelta(minutes=1)


@pytest.mark.parametrize(
    "start, rows_per_record",
    [
        (attention_windows.start_window_publisher, 1),
        (attention_windows.start_sliding_average, 5),
        (attention_windows.start_active_products, 1),
        (attention_windows.start_sessions, 1),
        (topics.start_dedup, 1),
    ],
)
def test_watermark_evicts_state_and_drops_late_records(
    topic, sink, options, start, rows_per_record
):
    with start(topic.stream, sink, options, lateness=MINUTE) as job:
        topic.send(
            make_topic_rows([make_record("old", 1, 0), make_record("new", 1, 3600)]),
            job,
        )
        assert sum("old" in row for row in sink.take()) == rows_per_record
        topic.send(make_topic_rows([make_record("late", 1, 0, arrived=3600)]), job)
        assert sink.take() == []
        assert count_state_rows(job) == rows_per_record


def test_watermark_evicts_old_word_count_windows(lines, sink, options):
    with words.start_window_counts(lines.stream, sink, options, lateness=MINUTE) as job:
        lines.send([make_access_row("a,b", 0), make_access_row("a", 3600)], job)
        assert (len(sink.take()), count_state_rows(job)) == (3, 1)


def test_complete_mode_word_counts_retain_all_windows(lines, sink, options):
    with pytest.raises(ValueError):
        words.start_window_counts(
            lines.stream, sink, options, mode="complete", lateness=MINUTE
        )
    with words.start_window_counts(lines.stream, sink, options, mode="complete") as job:
        lines.send([make_access_row("a,a", 0), make_access_row("b", 3600)], job)
        lines.send([make_access_row("a", 4.9, arrived=3600)], job)
    assert sink.batches[1] == [(at(0), at(5), "a", 3), (at(3600), at(3605), "b", 1)]
