"""Learn score weights for views, dwell time and bookmarks from purchase data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from streamguard.models.logistic import Logistic
from streamguard.settings import ScoreWeights

_FEATURES = ("views", "stay", "collected")


def fit_purchase_model(records: DataFrame, penalty: float = 0.0005) -> Logistic:
    """Fit a model of a record's purchase probability from its unscaled views, dwell time and bookmark."""
    return Logistic.fit_unscaled(records, _FEATURES, col("bought") > 0, penalty)


def as_score_weights(model: Logistic) -> ScoreWeights:
    """Convert the model's weights to `ScoreWeights` for the scoring jobs. Missing weights keep their defaults."""
    return ScoreWeights(
        **{term: weight for term, weight in model.weights.items() if term in _FEATURES}
    )
