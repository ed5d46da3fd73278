"""Streaming word counts. By default, late data is always counted.

In `update` mode the sink receives only changed counts, and `LogTable.latest` returns the full result at any
time. In `complete` mode it receives all counts after every batch, which suits displaying a small result.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from streamguard.operators.parsing import split_words
from streamguard.operators.windows import with_watermark, count_words_by_window
from streamguard.settings import WORD_WINDOW
from streamguard.sinks import Sink
from streamguard.streaming.runtime import Job, OutputSpec, StreamOptions, start

RUNNING_COUNT_SCHEMA = "word string, occurrences bigint"
WINDOW_COUNT_SCHEMA = (
    f"window_start timestamp, window_end timestamp, {RUNNING_COUNT_SCHEMA}"
)


def start_window_counts(
    lines: DataFrame,
    counts: Sink,
    options: StreamOptions,
    length: timedelta = WORD_WINDOW,
    mode: str = "update",
    lateness: timedelta | None = None,
) -> Job:
    """Count each comma-separated word per window of `ts`. `lateness` sets a watermark that evicts older windows."""
    if lateness is not None and mode == "complete":
        raise ValueError(
            "a complete result cannot forget windows; use update mode with a lateness"
        )
    words = split_words(with_watermark(lines, "ts", lateness))
    return start(
        options,
        OutputSpec("counts", count_words_by_window(words, length), counts, mode),
    )


def start_running_counts(
    lines: DataFrame, counts: Sink, options: StreamOptions, mode: str = "update"
) -> Job:
    """Count each comma-separated word over the whole stream."""
    totals = split_words(lines).groupBy("word").agg(count("*").alias("occurrences"))
    return start(options, OutputSpec("counts", totals, counts, mode))
