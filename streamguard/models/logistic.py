"""Logistic regression stored as a small table of weights and evaluated as a column expression."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, exp, lit

from streamguard.cluster import checkpoint
from streamguard.models import newton

INTERCEPT = "intercept"

_MAX_ITERATIONS = 1000


@dataclass(frozen=True)
class Logistic:
    """A logistic model with an intercept and one weight per feature column. An empty model always predicts 0.5."""

    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        feature_cols: Sequence[str],
        label: Column,
        penalty: float,
        tolerance: float,
    ) -> "Logistic":
        """Minimise the mean logistic loss plus `penalty` times the squared weights of the standardised features.

        Training stops when the relative change in loss falls below `tolerance`. Returns an empty model unless the
        boolean `label` contains both classes.
        """
        if (examples := _aggregate_examples(df, feature_cols, label)) is None:
            return cls({})
        estimator = LogisticRegression(
            family="binomial",
            weightCol="copies",
            regParam=2 * penalty,
            maxIter=_MAX_ITERATIONS,
            tol=tolerance,
        )
        model = estimator.fit(
            examples.withColumn("features", array_to_vector(array(*feature_cols)))
        )
        if model.summary.totalIterations >= _MAX_ITERATIONS:
            raise ArithmeticError("the logistic regression did not converge")
        return cls(
            {
                INTERCEPT: model.intercept,
                **dict(zip(feature_cols, model.coefficients.toArray().tolist())),
            }
        )

    @classmethod
    def fit_unscaled(
        cls, df: DataFrame, feature_cols: Sequence[str], label: Column, penalty: float
    ) -> "Logistic":
        """Like `fit`, but for a few unscaled features of any magnitude. The L2 `penalty` must be positive."""
        if (examples := _aggregate_examples(df, feature_cols, label)) is None:
            return cls({})
        return cls(
            dict(zip([INTERCEPT, *feature_cols], newton.minimise(examples, penalty)))
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "Logistic":
        """Load a model from a table produced by `to_table`."""
        return cls({row.term: row.weight for row in table.collect()})

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one (`term`, `weight`) row for the intercept and for each feature."""
        terms = pa.array(list(self.weights), pa.string())
        weights = pa.array(list(self.weights.values()), pa.float64())
        return spark.createDataFrame(
            pa.table({"term": terms, "weight": weights})
        ).coalesce(1)

    def chance(self) -> Column:
        """Return the positive-class probability, for a batch or streaming DataFrame with the feature columns."""
        terms = (
            weight if term == INTERCEPT else col(term) * weight
            for term, weight in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(0.0))))


def _aggregate_examples(
    df: DataFrame, feature_cols: Sequence[str], label: Column
) -> DataFrame | None:
    """Return the distinct examples with their counts as `copies`, or None unless both classes are present."""
    label_stats = Observation()
    example_counts = df.groupBy(*feature_cols, label.cast("double").alias("label")).agg(
        count("*").alias("copies")
    )
    examples = checkpoint(
        example_counts.observe(
            label_stats, (F.min("label") < F.max("label")).alias("both")
        )
    )
    return examples if label_stats.get["both"] else None
