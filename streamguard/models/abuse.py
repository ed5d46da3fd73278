"""Abuse risk model trained on visitor activity features, with labels from the denylist."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from streamguard.cluster import checkpoint
from streamguard.models.logistic import Logistic
from streamguard.models.rhythm import ACTIVITY_FEATURES, build_activity_features
from streamguard.operators.screening import flag_denylisted
from streamguard.settings import SESSION_GAP, VISITOR_KEYS

# The model requires non-null features. For visitors with too few pauses, impute the longest gap a session allows.
_PAUSE_FEATURE_DEFAULTS = {
    "pause": math.log(SESSION_GAP.total_seconds()),
    "irregularity": 0.0,
}


def build_labelled_features(accesses: DataFrame, entries: DataFrame) -> DataFrame:
    """Build activity features with the label `listed`, marking a third of user IDs as `held_out` from training."""
    labelled = checkpoint(
        flag_denylisted(
            build_activity_features(accesses).fillna(_PAUSE_FEATURE_DEFAULTS),
            entries,
            costly=True,
        )
    )
    return labelled.withColumn("held_out", col("user_id") % 3 == 0)


def fit_risk_model(labelled: DataFrame) -> Logistic:
    """Fit a model of the probability that a visitor is denylisted, excluding the holdout set."""
    train_df = labelled.filter(~col("held_out"))
    return Logistic.fit(
        train_df, ACTIVITY_FEATURES, col("listed"), penalty=0.001, tolerance=1e-3
    )


def predict_risk(accesses: DataFrame, model: Logistic) -> DataFrame:
    """Predict each visitor's `risk` using a model from `fit_risk_model`."""
    return (
        build_activity_features(accesses)
        .fillna(_PAUSE_FEATURE_DEFAULTS)
        .select(*VISITOR_KEYS, model.chance().alias("risk"))
    )
