"""A span classifier trained on labeler votes, without ground-truth labels.

Expectation-maximisation estimates each labeler's reliability from the agreement between labelers (Dawid and Skene,
1979; Ratner et al., 2016). The resulting soft labels train a logistic regression. Both steps need only the candidate
count for each combination of kind, votes and features. Spark aggregates these counts over the whole corpus, and there
are fewer than 100,000 combinations regardless of corpus size.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, exp, when

# Prior on labeler reliability. Its pseudo-count is a fraction of the labeler's vote count plus a constant.
_PRIOR_RELIABILITY = 0.85
_PRIOR_SHARE = 0.1
_PRIOR_VOTES = 10

_L2_PENALTY = 0.01
_TOLERANCE = 1e-8
_MAX_STEPS = 1000


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler reliabilities, plus the classifier's feature weights and per-kind intercepts."""

    reliabilities: Mapping[str, float]
    weights: Mapping[str, float]
    intercepts: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        kinds: Sequence[str],
        vote_cols: Sequence[str],
        feature_cols: Sequence[str],
        prior: float,
    ) -> "SpanModel":
        """Fit on all candidates' `kind`, votes and features. `prior` is the PII probability if all labelers abstain."""
        input_cols = [*vote_cols, *feature_cols]
        groups = sorted(df.groupBy("kind", *input_cols).count().collect())
        counts = np.array([group["count"] for group in groups], float)
        rows = [
            [*group[1:-1], *(group.kind == kind for kind in kinds)] for group in groups
        ]
        features = np.array(rows, float).reshape(
            len(groups), len(input_cols) + len(kinds)
        )

        reliabilities, soft_labels = estimate_reliabilities(
            features[:, : len(vote_cols)], counts, prior
        )
        # Sharpen by squaring the odds, so the classifier follows confident labels more than uncertain ones.
        sharpened_labels = soft_labels**2 / (soft_labels**2 + (1 - soft_labels) ** 2)
        initial_weights = np.concatenate(
            [
                _logit(reliabilities),
                np.zeros(len(feature_cols)),
                np.full(len(kinds), _logit(prior)),
            ]
        )
        weights = _fit_logistic(
            features, sharpened_labels, counts, initial_weights
        ).tolist()
        return cls(
            dict(zip(vote_cols, reliabilities.tolist())),
            dict(zip(input_cols, weights)),
            dict(zip(kinds, weights[len(input_cols) :])),
        )

    def score(self) -> Column:
        """Return the predicted probability that a candidate is PII."""
        intercept = coalesce(
            *(
                when(col("kind") == kind, value)
                for kind, value in self.intercepts.items()
            )
        )
        return 1 / (
            1
            + exp(
                -sum(
                    (col(name) * weight for name, weight in self.weights.items()),
                    intercept,
                )
            )
        )


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the accuracy of each labeler (column of `votes`) and the probability that each row is PII.

    A single vote carries no information about agreement, so only rows with multiple votes affect the accuracies.
    """
    counts = counts * (np.abs(votes).sum(axis=1) > 1)
    vote_counts = counts @ np.abs(votes)
    pseudo_counts = _PRIOR_VOTES + _PRIOR_SHARE * vote_counts
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(_MAX_STEPS):
        probs = _sigmoid(_logit(prior) + votes @ _logit(reliabilities))
        correct = (counts * probs) @ (votes > 0) + (counts * (1 - probs)) @ (votes < 0)
        previous = reliabilities
        reliabilities = (correct + _PRIOR_RELIABILITY * pseudo_counts) / (
            vote_counts + pseudo_counts
        )
        if np.abs(reliabilities - previous).max() < _TOLERANCE:
            return reliabilities, probs
    raise ArithmeticError("the labelers' reliabilities did not converge")


def _fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression with damped Newton steps and an L2 penalty on the distance from `initial_weights`."""
    sample_weights = counts / max(counts.sum(), 1)
    weights = initial_weights
    for _ in range(_MAX_STEPS):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (probs - labels)) + _L2_PENALTY * (
            weights - initial_weights
        )
        if np.abs(gradient).max() < _TOLERANCE:
            return weights
        hessian = (
            features.T * (sample_weights * probs * (1 - probs))
        ) @ features + _L2_PENALTY * np.eye(len(initial_weights))
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step / max(1, np.abs(features @ step).max())
    raise ArithmeticError("the span classifier did not converge")


def _sigmoid(value: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-value))


def _logit(prob: np.ndarray | float) -> np.ndarray:
    return np.log(prob / (1 - prob))
