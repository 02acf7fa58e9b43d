"""Huber regression, which is robust to outliers such as extreme delays and clock errors.

MLlib's Huber regression estimates its own threshold. Here the threshold is specified in minutes.
"""

from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, least, lit, signum, when

from gatecast.models.features import Features
from gatecast.models.linear import LinearModel
from gatecast.models.solvers import ConvergenceError
from gatecast.storage.shared import checkpoint

_TOLERANCE = 1e-13


class RobustFit(NamedTuple):
    model: LinearModel
    n: int
    mean_loss: float | None


class _LossDerivatives(NamedTuple):
    """The loss, negative gradient, and inlier and outlier curvature at given coefficients."""

    n: int
    loss: float
    downhill: np.ndarray
    inliers: np.ndarray
    outliers: np.ndarray

    def step(self, damping: float) -> np.ndarray:
        """Return the update: a Newton step at damping 0, or IRLS (guaranteed descent) at 1."""
        hessian = self.inliers + damping * self.outliers
        scale = np.sqrt(np.diag(hessian))
        scale[scale == 0] = 1.0
        return (
            np.linalg.lstsq(hessian / np.outer(scale, scale), self.downhill / scale)[0]
            / scale
        )


def fit_huber(
    df: DataFrame, features: Features, threshold: float = 15.0, max_iter: int = 200
) -> RobustFit:
    """Minimise the Huber loss, which is quadratic up to ``threshold`` and linear beyond it.

    The input is scanned once. Each iteration then aggregates over the distinct label and feature
    combinations. Raises ``ConvergenceError`` if more than ``max_iter`` iterations are needed.
    """
    if features.categorical:
        raise ValueError("The robust fit takes numeric features only.")
    grouped = df.filter(features.complete()).groupBy(features.label, *features.numeric)
    counts_df = checkpoint(grouped.agg(F.count("*").alias("_count")))

    least_squares = _compute_loss_derivatives(
        counts_df, features, np.zeros(len(features.numeric) + 1), np.inf
    )
    if not least_squares.n:
        return RobustFit(LinearModel.of(None, dict.fromkeys(features.numeric)), 0, None)
    coefficients = least_squares.step(0.0)
    damping = 1e-6
    current = _compute_loss_derivatives(counts_df, features, coefficients, threshold)
    for _ in range(max_iter):
        step = current.step(damping)
        if step @ current.downhill <= _TOLERANCE * (current.loss + current.n):
            intercept, *slopes = (coefficients + step).tolist()
            model = LinearModel.of(
                intercept, dict(zip(features.numeric, slopes, strict=True))
            )
            return RobustFit(model, current.n, current.loss / current.n)
        candidate = _compute_loss_derivatives(
            counts_df, features, coefficients + step, threshold
        )
        if candidate.loss <= current.loss or damping == 1.0:
            coefficients = coefficients + step
            current = candidate
            damping = max(damping / 10, 1e-6)
        else:
            damping = min(max(damping, 1e-3) * 10, 1.0)
    raise ConvergenceError(f"The robust fit has not converged in {max_iter} passes.")


def _compute_loss_derivatives(
    counts_df: DataFrame, features: Features, coefficients: np.ndarray, threshold: float
) -> _LossDerivatives:
    inputs = [lit(1.0), *(col(column).cast("double") for column in features.numeric)]
    prediction = sum(x * b for x, b in zip(inputs, coefficients.tolist(), strict=True))
    count = col("_count")
    error = col("_error")
    abs_error = F.abs("_error")
    clipped = least(abs_error, lit(threshold))
    inlier_weight = when(abs_error <= threshold, count).otherwise(0)
    outlier_weight = when(abs_error > threshold, count * clipped / abs_error).otherwise(
        0
    )
    index_pairs = list(combinations_with_replacement(range(len(inputs)), 2))
    n, loss, neg_gradient, *upper_triangles = (
        counts_df.withColumn("_error", col(features.label) - prediction)
        .agg(
            F.sum(count),
            F.sum(count * clipped * (abs_error - clipped / 2)),
            array(*(F.sum(count * signum(error) * clipped * x) for x in inputs)),
            array(
                *(F.sum(inlier_weight * inputs[i] * inputs[j]) for i, j in index_pairs)
            ),
            array(
                *(F.sum(outlier_weight * inputs[i] * inputs[j]) for i, j in index_pairs)
            ),
        )
        .first()
    )
    matrices = np.zeros((2, len(inputs), len(inputs)))
    if n:
        i, j = np.transpose(index_pairs)
        matrices[:, i, j] = matrices[:, j, i] = upper_triangles
    return _LossDerivatives(n or 0, loss, np.array(neg_gradient), *matrices)
