"""Fuzzy matching of strings within edit distance 1, using an equi-join instead of a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, levenshtein, xxhash64

from streamguard.functions.spelling import wildcard_hashes


def join_within_one_edit(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return all `left_text`, `right_text` pairs of non-empty strings with an edit `distance` of 0 or 1.

    Both inputs have a single `text` column and are scanned twice. Two strings are within one edit if and only if
    they share a single-wildcard pattern, so joining on patterns yields very few false positives. That join
    shuffles only hashes, which keeps very long strings cheap; each candidate is then verified by Levenshtein distance.
    """
    left, right = (
        _with_ids(df, side) for df, side in ((left, "left"), (right, "right"))
    )
    candidates_df = (
        _explode_wildcard_hashes(left, "left")
        .join(_explode_wildcard_hashes(right, "right"), "pattern")
        .drop("pattern")
        .distinct()
    )
    return (
        candidates_df.join(left, "left_id")
        .join(right, "right_id")
        .select(
            "left_text",
            "right_text",
            levenshtein("left_text", "right_text", 1).alias("distance"),
        )
        .filter(col("distance") >= 0)
    )


def _with_ids(df: DataFrame, side: str) -> DataFrame:
    distinct_df = df.filter(col("text") != "").distinct()
    return distinct_df.select(
        xxhash64("text").alias(f"{side}_id"), col("text").alias(f"{side}_text")
    )


def _explode_wildcard_hashes(df: DataFrame, side: str) -> DataFrame:
    # Hint a sort-merge join: Spark's size estimate assumes one pattern per string, so it might broadcast these rows.
    return df.select(
        f"{side}_id", explode(wildcard_hashes(f"{side}_text")).alias("pattern")
    ).hint("merge")
