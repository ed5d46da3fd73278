"""Segment products by visitor engagement."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop, zeroifnull

from streamguard.cluster import checkpoint, run_concurrently
from streamguard.functions.numbers import finite_or_null
from streamguard.operators.parsing import MEASURES

_FEATURE_COLUMNS = tuple(f"avg_{name}" for name in MEASURES)

# A standard deviation this small relative to the mean is floating-point noise.
_EPSILON = 1e-12


def segment_products(
    records: DataFrame, num_segments: int = 4, num_runs: int = 2
) -> DataFrame:
    """Return each product's mean views, dwell time, bookmarks and purchases, and its k-means `segment`.

    These features are standardised across products for clustering. Of `num_runs` runs, the lowest-cost model is used.
    """
    feature_stats = Observation()
    means = records.groupBy("product_id").agg(
        *(
            avg(name).alias(feature_col)
            for name, feature_col in zip(MEASURES, _FEATURE_COLUMNS)
        )
    )
    stat_exprs = (
        array(
            avg(finite_or_null(col(name))), stddev_pop(finite_or_null(col(name)))
        ).alias(name)
        for name in _FEATURE_COLUMNS
    )
    profiles = checkpoint(
        means.observe(feature_stats, count("*").alias("products"), *stat_exprs)
    )
    if feature_stats.get["products"] < 2:
        return profiles.withColumn("segment", lit(0))

    standardised = array(
        *(_standardise(name, *feature_stats.get[name]) for name in _FEATURE_COLUMNS)
    )
    features_df = profiles.withColumn("features", array_to_vector(standardised))
    # Spark's block solver fails if there are fewer distinct points than segments.
    kmeans = partial(
        KMeans, k=num_segments, tol=0.01, solver="row", predictionCol="segment"
    )
    models = run_concurrently(
        records.sparkSession,
        *(partial(kmeans(seed=seed).fit, features_df) for seed in range(num_runs)),
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )


def _standardise(column: str, mean: float | None, stddev: float | None) -> Column:
    if not stddev or stddev <= _EPSILON * abs(mean):
        return lit(0.0)
    return zeroifnull(finite_or_null((col(column) - mean) / stddev))
