"""Unsupervised detection of bots and of visitors who artificially promote products."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from streamguard.cluster import checkpoint
from streamguard.models.rhythm import build_activity_features
from streamguard.operators.joins import lookup_join, materialize
from streamguard.operators.screening import drop_denylisted
from streamguard.settings import VISITOR_KEYS

# The direction in which each feature is suspicious. Infrequent or slow visitors are outliers too, but harmless.
_FEATURE_DIRECTIONS = {
    "volume": 1,
    "peak": 1,
    "density": 1,
    "visits": 1,
    "focus": 1,
    "pause": -1,
    "irregularity": -1,
    "stay": -1,
}

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

# Prevents small deviations in a near-constant feature from producing large z-scores.
_MIN_SCALE = 0.25


def compute_anomaly_scores(
    accesses: DataFrame, records: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return each non-denylisted visitor's `anomaly` score, top contributing feature (`reason`) and `over_limit`.

    Features are converted to z-scores using the median and interquartile range, which are robust to outliers.
    `anomaly` is the root mean square of the z-scores in the suspicious direction, over non-null features, and is below
    1 for a typical visitor. A high score without `over_limit` indicates abuse that the rate limit misses.
    """
    activity_features = drop_denylisted(
        build_activity_features(accesses), entries, costly=True
    )
    visitors = checkpoint(
        lookup_join(
            activity_features,
            materialize(_build_shopping_features(records)),
            "name",
            "left",
            costly=True,
        )
    )
    quartiles = visitors.agg(
        *(
            percentile_approx(feature, [0.25, 0.5, 0.75]).alias(feature)
            for feature in _FEATURE_DIRECTIONS
        )
    ).first()

    z_scores = {}
    for feature, direction in _FEATURE_DIRECTIONS.items():
        q1, median, q3 = quartiles[feature] or (0.0, 0.0, 0.0)
        scale = max((q3 - q1) / _NORMAL_IQR, _MIN_SCALE)
        z_scores[feature] = greatest(
            (col(feature) - median) * (direction / scale), lit(0.0)
        )
    sum_of_squares = reduce(add, (z_score**2 for z_score in z_scores.values()))
    non_null_count = reduce(
        add, (isnotnull(feature).cast("int") for feature in _FEATURE_DIRECTIONS)
    )
    contributions = (
        struct(z_score.alias("by"), lit(feature).alias("trait"))
        for feature, z_score in z_scores.items()
    )
    return (
        visitors.withColumn("anomaly", sqrt(sum_of_squares / non_null_count))
        .withColumn(
            "reason", when(col("anomaly") > 0, greatest(*contributions)["trait"])
        )
        .select(*VISITOR_KEYS, "anomaly", "reason", "over_limit")
    )


def _build_shopping_features(records: DataFrame) -> DataFrame:
    """Compute each sender's log records per product (`focus`) and mean log dwell time (`stay`)."""
    return (
        records.filter(isnotnull("sender"))
        .groupBy(col("sender").alias("name"))
        .agg(
            log(count("*") / count_distinct("product_id")).alias("focus"),
            avg(log1p(greatest("stay", lit(0.0)))).alias("stay"),
        )
    )
