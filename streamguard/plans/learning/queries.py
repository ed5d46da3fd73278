"""Queries that train models on the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from streamguard.cluster import checkpoint
from streamguard.functions.time import floor_to_delivery
from streamguard.models import (
    abuse,
    anomalies,
    forecast,
    purchases,
    recommendations,
    segments,
)
from streamguard.models.logistic import Logistic
from streamguard.operators.screening import drop_denylisted
from streamguard.plans.run import QueryRun
from streamguard.settings import VISITOR_KEYS
from streamguard.sources.archive import Archive


def abuse_risk_model(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit and save an abuse risk model on access timing features and denylist labels, then score every visitor."""
    run = QueryRun(spark, data_dir, work_dir)
    features_df = abuse.build_labelled_features(run.accesses(), run.entries())
    model_df = run.store("model", abuse.fit_risk_model(features_df).to_table(spark))
    return features_df.select(
        *VISITOR_KEYS,
        "listed",
        "held_out",
        Logistic.from_table(model_df).chance().alias("risk")
    )


def visitor_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unsupervised anomaly scores for non-denylisted visitors from access timing and shopping behaviour."""
    archive = Archive(spark, data_dir)
    return anomalies.compute_anomaly_scores(
        archive.accesses(), archive.records(), archive.entries()
    )


def attention_weights_fit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit and save weights for views, dwell time and bookmarks, using purchases as labels."""
    run = QueryRun(spark, data_dir, work_dir)
    return run.store(
        "weights", purchases.fit_purchase_model(run.records()).to_table(spark)
    )


def product_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into four segments by visitor behaviour."""
    return segments.segment_products(Archive(spark, data_dir).records())


def attention_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each product's 5-minute-ahead attention forecast against actuals for the latest windows."""
    return forecast.backtest(Archive(spark, data_dir).records())


def product_recommendations(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write ten unseen product recommendations per non-denylisted sender, holding out the last delivery for testing."""
    run = QueryRun(spark, data_dir, work_dir)
    records_df = run.records().filter(isnotnull("sender"))
    interactions_df = records_df.select(
        "sender", "product_id", "score", floor_to_delivery().alias("delivery")
    )
    allowed_df = checkpoint(drop_denylisted(interactions_df, run.entries(), "sender"))
    train_df = allowed_df.filter(
        col("delivery") < allowed_df.agg(F.max("delivery")).scalar()
    )
    return run.store("recommendations", recommendations.recommend(train_df))
