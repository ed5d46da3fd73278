"""Word statistics from stored lines."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from streamguard.cluster import checkpoint
from streamguard.operators.joins import lookup_join, materialize
from streamguard.operators.ranking import top_n_per_group
from streamguard.operators.sketches import CountMinSketch
from streamguard.operators.windows import count_words_by_window
from streamguard.settings import TREND_WINDOW, WORD_WINDOW


def rank_top_words(
    words: DataFrame, window_duration: timedelta = WORD_WINDOW, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` most frequent non-empty words per window and their `share`. Ties break lexicographically."""
    counts = count_words_by_window(words.filter(col("word") != ""), window_duration)
    window_totals = counts.groupBy("window_start").agg(
        F.sum("occurrences").alias("total")
    )
    top_words = top_n_per_group(
        counts, ["window_start"], [desc("occurrences"), "word"], top_n
    )
    share = (col("occurrences") / col("total")).alias("share")
    return top_words.join(window_totals, "window_start").select(
        "window_start", "place", "word", "occurrences", share
    )


def rank_trending_words(
    words: DataFrame,
    window_duration: timedelta = TREND_WINDOW,
    top_n: int = 10,
    min_count: int = 10,
) -> DataFrame:
    """Return the `top_n` words by lift per window, among non-empty words occurring at least `min_count` times in it.

    A word's `lift` is its share of the window divided by its share of all windows.
    """
    counts = checkpoint(
        count_words_by_window(words.filter(col("word") != ""), window_duration).drop(
            "window_end"
        )
    )
    total = F.sum("occurrences")
    word_totals = materialize(
        counts.groupBy("word")
        .agg(total.alias("overall"))
        .filter(col("overall") >= min_count)
    )
    window_totals = counts.groupBy("window_start").agg(total.alias("in_window"))
    frequent_words = lookup_join(
        counts.filter(col("occurrences") >= min_count), word_totals, "word"
    )
    # Within a window, lift is proportional to the fraction of a word's occurrences that fall in that window.
    fraction = col("occurrences") / col("overall")
    top_words = top_n_per_group(
        frequent_words,
        ["window_start"],
        [fraction.desc(), desc("occurrences"), "word"],
        top_n,
    )
    lift = fraction / (col("in_window") / counts.agg(total).scalar())
    return top_words.join(window_totals, "window_start").select(
        "window_start", "place", "word", "occurrences", lift.alias("lift")
    )


def build_word_sketch(
    words: DataFrame, sketch: CountMinSketch = CountMinSketch()
) -> DataFrame:
    """Build a fixed-size count-min sketch of word frequencies. Use `sketch.merge` to combine multiple loads."""
    return sketch.build(words.withColumn("occurrences", lit(1)), "word", "occurrences")


def estimate_word_counts(
    sketch_df: DataFrame, words: DataFrame, sketch: CountMinSketch = CountMinSketch()
) -> DataFrame:
    """Estimate each distinct word's `occurrences` from the sketch, and add the exact `total_words`."""
    estimates = sketch.estimate(
        sketch_df, words.select("word").distinct(), "word", "occurrences"
    )
    return estimates.withColumn("total_words", sketch.total(sketch_df))
