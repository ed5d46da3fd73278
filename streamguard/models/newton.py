"""Damped Newton solver for logistic regression on a few unscaled features of any magnitude.

Each step solves a weighted least-squares problem. Every task reduces its rows to a small triangular factor by QR
decomposition, which, unlike the normal equations, preserves the contribution of ordinary rows alongside an extreme
outlier. A second pass runs a line search, evaluating many step sizes at once.

A saturated row (one predicted with near certainty) has no curvature and does not contribute to the step. If its
features are very large, the step can sharply increase its loss and block progress. The step is then recomputed with
that row's margin constrained to stay saturated.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STEP_SIZES = np.append(0, 2.0 ** np.arange(-12, 7))
_SATURATION_MARGIN = 40
_HOLDING_CURVATURE = 1e-6
_ROUNDING_TOLERANCE = 1e-14
_TOLERANCE = 1e-11
_CONVERGENCE_STEPS = 4
_MAX_STEPS = 200


def minimise(examples: DataFrame, penalty: float) -> list[float]:
    """Return the intercept and weights that minimise the mean loss plus `penalty` times the squared weights.

    `examples` must be materialized, with columns in this order: the features, a 0/1 `label` and a `copies` count.
    """
    num_weights = len(examples.columns) - 1
    ridge = np.sqrt(2 * penalty * examples.agg(F.sum("copies")).first()[0]) * (
        np.arange(num_weights) > 0
    )
    coalesced = examples.coalesce(examples.sparkSession.sparkContext.defaultParallelism)
    weights = np.zeros(num_weights)
    blocked = []
    stable_steps = 0
    for _ in range(_MAX_STEPS):
        task_factors = _collect_task_summaries(
            coalesced, partial(_reduce_least_squares, weights, blocked)
        )
        pivot_order, r_factor = _triangularise(
            np.vstack(
                [task_factors, np.column_stack([np.diag(ridge), -ridge * weights])]
            )
        )
        step = np.linalg.solve(r_factor[:, pivot_order], r_factor[:, -1])[
            np.argsort(pivot_order)
        ]
        trials = weights + _STEP_SIZES[:, None] * step
        losses = (
            _collect_task_summaries(coalesced, partial(_compute_losses, trials)).sum(
                axis=0
            )
            + ((ridge * trials) ** 2).sum(axis=1) / 2
        )
        within_tolerance = losses <= losses.min() * (1 + _TOLERANCE)
        if not within_tolerance[0]:
            weights = trials[losses.argmin()]
            blocked = []
            stable_steps = 0
        elif not within_tolerance[_STEP_SIZES == 1]:
            blocked = [*blocked, weights + step]
        elif stable_steps == _CONVERGENCE_STEPS:
            return (weights + step).tolist()
        elif within_tolerance[-1]:
            # A nearly saturated outlier can cause false convergence. Take the largest step to saturate it fully.
            weights = trials[-1]
            blocked = []
            stable_steps = _CONVERGENCE_STEPS
        else:
            weights = weights + step
            blocked = []
            stable_steps = stable_steps + 1
    raise ArithmeticError("the logistic regression did not converge")


def _collect_task_summaries(examples: DataFrame, summarise: partial) -> np.ndarray:
    """Apply `summarise` to each partition and collect the few resulting rows on the driver."""

    def summarise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {
                "row": pa.array(
                    summarise(map(_to_signed_features, batches)).tolist(),
                    pa.list_(pa.float64()),
                )
            }
        )

    return np.array(
        examples.mapInArrow(summarise_partition, "row array<double>")
        .toArrow()["row"]
        .to_pylist()
    )


def _to_signed_features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the design matrix, with a leading intercept column, and the example counts.

    Rows with label 0 are negated so that a larger margin is always better.
    """
    *features, labels, counts = (column.to_numpy() for column in batch.columns)
    return (
        np.column_stack([np.ones(len(batch)), *features]) * (2 * labels - 1)[:, None],
        counts,
    )


def _reduce_least_squares(
    weights: np.ndarray, blocked: Sequence[np.ndarray], batches: Iterable[tuple]
) -> np.ndarray:
    r_factor = np.empty((0, len(weights) + 1))
    for features, counts in batches:
        margins = _compute_margins(features, np.array([weights, *blocked]))
        current_margins = np.clip(
            margins[:, 0], -_SATURATION_MARGIN, _SATURATION_MARGIN
        )
        residuals = (current_margins < _SATURATION_MARGIN) / (
            1 + np.exp(current_margins)
        )
        is_constrained = (current_margins >= 0) & (
            margins.min(axis=1) < current_margins - 1
        )
        curvature = np.maximum(
            residuals / (1 + np.exp(-current_margins)),
            is_constrained * _HOLDING_CURVATURE,
        )
        # A constrained row's margin must end up slightly above its potential rounding error.
        min_gain = np.where(
            is_constrained,
            (np.abs(features) * _ROUNDING_TOLERANCE)
            @ np.abs([weights, *blocked]).max(axis=0)
            - margins[:, 0],
            0,
        )
        targets = np.maximum(
            min_gain,
            np.divide(
                residuals, curvature, out=np.zeros(len(features)), where=residuals > 0
            ),
        )
        augmented_matrix = (
            np.column_stack([features, targets]) * np.sqrt(counts * curvature)[:, None]
        )
        r_factor = _triangularise(np.vstack([r_factor, augmented_matrix]))[1]
    return r_factor


def _triangularise(augmented_matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a column pivot order and an equivalent least-squares system that is triangular in that order.

    Rows and columns are sorted by descending magnitude before the QR decomposition.
    """
    magnitudes = np.abs(augmented_matrix[:, :-1])
    pivot_order = np.argsort(-magnitudes.max(axis=0))
    column_order = np.append(pivot_order, len(pivot_order))
    r_factor = np.linalg.qr(
        augmented_matrix[np.argsort(-magnitudes.max(axis=1))][:, column_order], "r"
    )
    return pivot_order, r_factor[: len(pivot_order), np.argsort(column_order)]


def _compute_losses(trials: np.ndarray, batches: Iterable[tuple]) -> np.ndarray:
    batch_losses = (
        counts @ np.logaddexp(0, -_compute_margins(features, trials))
        for features, counts in batches
    )
    with np.errstate(over="ignore"):
        return sum(batch_losses, np.zeros((1, len(trials))))


def _compute_margins(features: np.ndarray, trials: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore", invalid="ignore"):
        return np.nan_to_num(features @ trials.T, nan=-np.inf)
