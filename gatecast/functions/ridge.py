"""Column expressions for fitting one ridge regression per group on a few numeric features.

A regular aggregation reduces each group to sufficient statistics (exact decimal sums), so a skewed
key such as a hub airport is partially aggregated across tasks like any other, in batch or
streaming. The objective matches ``models.linear.LinearLearner``. Each group's sums are then
evaluated with rational arithmetic, so large offsets and outliers cause no loss of precision.
"""

from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, Row, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, lit, struct, try_divide, when

# Values are limited to six decimal places and a magnitude below 1e12, which keeps products exact.
_DECIMAL_TYPE = "decimal(18,6)"


class RidgeExpressions:
    """Expressions for regressing ``label`` on ``features``. Input rows must have all these values.

    Index 0 is the constant 1, index 1 is the label, and the remaining indices are the features.
    """

    def __init__(self, label: str, features: Sequence[str], strength: float = 0.1):
        if not features or strength <= 0:
            raise ValueError("Needs a feature and a positive strength.")
        self.columns = (label, *features)
        self.strength = strength
        self.pairs = list(
            combinations_with_replacement(range(len(self.columns) + 1), 2)
        )
        self.sum_names = ["n", *(f"sum_{i}_{j}" for i, j in self.pairs[1:])]
        self.slope_names = [f"{feature}_slope" for feature in features]

    def moments(self, condition: Column | None = None) -> Column:
        """Aggregate a group into ``n`` and its moment sums, optionally filtered by ``condition``."""
        condition = lit(True) if condition is None else condition
        x = [
            None,
            *(
                when(condition, col(column).cast(_DECIMAL_TYPE))
                for column in self.columns
            ),
        ]
        sums = (F.sum(x[i] * x[j] if i else x[j]) for i, j in self.pairs[1:])
        return self._struct([count(x[1]), *sums])

    def merge(self, moments: Column, window: WindowSpec | None = None) -> Column:
        """Combine the moments of several groups, as an aggregate or over ``window``."""
        sums = [F.sum(moments[name]) for name in self.sum_names]
        return self._struct(
            sums if window is None else [total.over(window) for total in sums]
        )

    def mean(self, moments: Column, column: str) -> Column:
        total = moments[f"sum_0_{self.columns.index(column) + 1}"]
        return try_divide(total.cast("double"), moments["n"])

    def fit(self, moments: Column) -> Column:
        """Fit a model as a struct of ``intercept`` and ``<feature>_slope``; null for an empty group."""
        build_moment_matrix = self._mean_products()
        strength = self.strength
        coef_names = ["intercept", *self.slope_names]

        def solve(sums: dict) -> dict:
            moment_matrix = build_moment_matrix(sums)
            mean = moment_matrix[0, 1:]
            covariance = moment_matrix[1:, 1:] - np.outer(mean, mean)
            penalty = Fraction(strength / float(covariance[0, 0] or 1) ** 0.5)
            augmented = np.column_stack([covariance[1:, 1:], covariance[1:, 0]])
            for k, row in enumerate(augmented):
                row[k] = row[k] * (1 + penalty) or Fraction(1)
            for k in range(len(augmented)):
                pivot_row = augmented[k] / augmented[k, k]
                augmented -= np.outer(augmented[:, k], pivot_row)
                augmented[k] = pivot_row
            slopes = [Fraction(float(slope)) for slope in augmented[:, -1]]
            return dict(
                zip(
                    coef_names,
                    map(float, [mean[0] - mean[1:] @ slopes, *slopes]),
                    strict=True,
                )
            )

        @arrow_udf(", ".join(f"`{name}` double" for name in coef_names))
        def fit_udf(group_moments: pa.Array) -> pa.Array:
            models = (
                solve(sums) if sums["n"] else {} for sums in group_moments.to_pylist()
            )
            return pa.array(
                models, pa.struct([(name, pa.float64()) for name in coef_names])
            )

        return when(moments["n"] > 0, fit_udf(moments))

    def literal(self, model: Row | None) -> Column:
        """Convert a collected ``fit`` result to a literal column for scoring other rows."""
        coef_names = ["intercept", *self.slope_names]
        values = (
            lit(model and model[name]).cast("double").alias(name) for name in coef_names
        )
        return when(lit(model is not None), struct(*values))

    def predict(self, model: Column) -> Column:
        terms = zip(self.columns[1:], self.slope_names, strict=True)
        return sum(
            (col(feature) * model[name] for feature, name in terms), model["intercept"]
        )

    def rmse(self, model: Column, moments: Column) -> Column:
        """Compute a model's RMSE on the rows summarized by ``moments``; null if there are none."""
        build_moment_matrix = self._mean_products()

        def compute_rmse(coefficients: dict | None, sums: dict) -> float | None:
            if not coefficients or not sums["n"]:
                return None
            intercept, *slopes = map(Fraction, coefficients.values())
            weights = np.array([intercept, -1, *slopes])
            return float(weights @ build_moment_matrix(sums) @ weights) ** 0.5

        @arrow_udf("double")
        def rmse_udf(models: pa.Array, group_moments: pa.Array) -> pa.Array:
            return pa.array(
                map(compute_rmse, models.to_pylist(), group_moments.to_pylist()),
                pa.float64(),
            )

        return rmse_udf(model, moments)

    def _struct(self, sums: Sequence[Column]) -> Column:
        named_sums = zip(sums, self.sum_names, strict=True)
        return struct(*(total.alias(name) for total, name in named_sums))

    def _mean_products(self) -> Callable[[dict], np.ndarray]:
        """Return a function that builds the exact second-moment matrix from a group's sums.

        The closure does not capture ``self``, so executors can run it standalone.
        """
        (row_indices, col_indices), size = (
            zip(*self.pairs, strict=True),
            len(self.columns) + 1,
        )

        def build_moment_matrix(sums: dict) -> np.ndarray:
            matrix = np.empty((size, size), object)
            means = [Fraction(total) / sums["n"] for total in sums.values()]
            matrix[row_indices, col_indices] = matrix[col_indices, row_indices] = means
            return matrix

        return build_moment_matrix
