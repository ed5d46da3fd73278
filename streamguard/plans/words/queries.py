"""Queries on the feed of comma-separated words."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from streamguard.batch import words
from streamguard.operators.parsing import split_words
from streamguard.plans.run import QueryRun
from streamguard.sources.archive import Archive
from streamguard.streaming import words as live


def word_window_counts_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count each word in the stream per 5-second window."""
    run = QueryRun(spark, data_dir, work_dir)
    counts_table = run.upserts(
        "counts", live.WINDOW_COUNT_SCHEMA, "window_start", "word"
    )
    run.play(
        partial(live.start_window_counts, counts=counts_table.append), "word_lines"
    )
    return counts_table.read()


def word_running_counts_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Keep a running count of every word over the whole stream."""
    run = QueryRun(spark, data_dir, work_dir)
    counts_table = run.upserts("counts", live.RUNNING_COUNT_SCHEMA, "word")
    run.play(
        partial(live.start_running_counts, counts=counts_table.append), "word_lines"
    )
    return counts_table.read()


def word_window_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most frequent words in each 5-second window."""
    return words.rank_top_words(
        split_words(Archive(spark, data_dir).table("word_lines"))
    )


def word_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten trending words in each 5-minute window, relative to their baseline frequency."""
    return words.rank_trending_words(
        split_words(Archive(spark, data_dir).table("word_lines"))
    )


def approx_word_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write a fixed-size word count sketch, and estimate every word's count from it."""
    run = QueryRun(spark, data_dir, work_dir)
    words_df = split_words(run.table("word_lines"))
    return words.estimate_word_counts(
        run.store("summary", words.build_word_sketch(words_df)), words_df
    )
