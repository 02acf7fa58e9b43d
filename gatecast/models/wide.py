"""Ridge regression with one categorical column of unbounded cardinality.

Each row has only one category in that column, so given the other coefficients, a category's effect
is a shrunken mean of its residuals. Substituting that back leaves a system in the other terms (the
Frisch-Waugh-Lovell theorem). Its matrix is never materialized: the conjugate gradient solver needs
only matrix-vector products, which can be computed from per-category sums of the terms. The fit
without the wide column serves as the preconditioner. The result is exact after three narrow scans,
and memory is linear rather than quadratic in the number of terms.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    sequence,
    struct,
    when,
)

from gatecast.models.features import Features
from gatecast.models.linear import LinearLearner, LinearModel, build_linear_model
from gatecast.models.moments import Moments, compute_moments
from gatecast.models.solvers import solve_conjugate_gradient
from gatecast.models.sparse import MAX_LOCAL_ENTRIES, SparseRowMatrix
from gatecast.operators.frames import create_local_df, stack
from gatecast.operators.joins import lookup_join

_TOLERANCE, _GUIDE_TOLERANCE = 1e-12, 1e-5


@dataclass(frozen=True)
class WideModel:
    """A linear model plus a lookup table of the ``effect`` of each category in ``column``."""

    narrow: LinearModel
    column: str
    effects: DataFrame
    n_features: int
    n_train: int
    objective: float | None

    def with_effect(self, df: DataFrame) -> DataFrame:
        """Add the ``effect`` of each row's category, or null for unseen categories."""
        return lookup_join(df, self.effects, [self.column], "left")

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, dropping rows with a missing feature or an unseen category."""
        scored_df = self.with_effect(self.narrow.transform(df)).dropna(subset="effect")
        return scored_df.withColumn(
            "prediction", col("prediction") + col("effect")
        ).drop("effect")


def fit_wide(
    df: DataFrame,
    features: Features,
    column: str,
    learner: LinearLearner = LinearLearner(),
    local_entries: int = MAX_LOCAL_ENTRIES,
) -> WideModel:
    """Fit a ridge ``learner`` on ``features`` and the one-hot encoding of ``column``.

    ``local_entries`` is passed to ``sparse.SparseRowMatrix`` and only affects where matrix
    products are computed.
    """
    df = df.filter(features.plus(categorical=(column,)).complete())
    moments = compute_moments(df, features, lit(0), learner.max_sums).total()
    return fit_wide_from_moments(moments, df, column, learner, local_entries)


def fit_wide_from_moments(
    moments: Moments,
    df: DataFrame,
    column: str,
    learner: LinearLearner = LinearLearner(),
    local_entries: int = MAX_LOCAL_ENTRIES,
) -> WideModel:
    """Fit like ``fit_wide``, given complete rows and the ``moments`` of the other features."""
    if learner.penalty != "ridge" or not (learner.strength and learner.fit_intercept):
        raise ValueError(
            f"Needs a ridge with an intercept and a positive strength: {learner}"
        )
    if not (n := moments.n):
        empty_effects_df = create_local_df(
            df.sparkSession, [], f"`{column}` string, effect double"
        )
        return WideModel(
            learner.solve(moments),
            column,
            empty_effects_df,
            len(moments.terms),
            0,
            None,
        )

    # Vector layout: the constant 1, then the centered label, then the centered terms.
    stddevs = moments.deviations()
    covariance = moments.covariance()
    indicator_means = np.append(
        np.zeros(moments.numbers + 1), moments.mean[moments.numbers :]
    )
    intercept_basis, label_basis = np.eye(2, len(indicator_means))
    shrinkage = learner.strength / float(stddevs[0] or 1)
    category_sums = SparseRowMatrix(
        _aggregate_by_category(df, column, moments, shrinkage), local_entries
    )

    def uncenter(weights: np.ndarray) -> np.ndarray:
        return weights - intercept_basis * (indicator_means @ weights)

    def narrow_matvec(weights: np.ndarray) -> np.ndarray:
        return np.append(weights[0], covariance(weights[1:]))

    def schur_matvec(weights: np.ndarray) -> np.ndarray:
        absorbed = category_sums.gram(uncenter(weights)) / n
        return narrow_matvec(weights) - (absorbed - indicator_means * absorbed[0])

    # Solve in standardized units. A zero scale excludes the label and any zero-variance terms.
    scale = np.append(
        [1.0, 0.0],
        np.divide(1, stddevs, out=np.zeros(len(stddevs)), where=stddevs > 0)[1:],
    )
    penalty = shrinkage * (1 - intercept_basis)
    solution = np.zeros(len(indicator_means))

    def solve(
        matvec, rhs: np.ndarray, tolerance: float, preconditioner=None
    ) -> np.ndarray:
        def regularized_matvec(vector: np.ndarray) -> np.ndarray:
            return scale * matvec(scale * vector) + penalty * vector

        return solve_conjugate_gradient(
            regularized_matvec, rhs, learner.max_steps, tolerance, preconditioner
        )

    if stddevs[0] > 0 and (rhs := scale * schur_matvec(label_basis)).any():
        solution = solve(
            schur_matvec,
            rhs,
            _TOLERANCE,
            lambda r: solve(narrow_matvec, r, _GUIDE_TOLERANCE),
        )
    coefficients = scale * solution
    residual = label_basis - coefficients
    intercept = moments.mean[0] + coefficients[0] - coefficients[2:] @ moments.mean[1:]
    return WideModel(
        build_linear_model(moments, float(intercept), coefficients[2:].tolist()),
        column,
        category_sums.dots(uncenter(residual), column, "effect"),
        len(moments.terms) + category_sums.count,
        n,
        float(max(residual @ schur_matvec(residual), 0.0) + penalty @ solution**2),
    )


def _aggregate_by_category(
    df: DataFrame, column: str, moments: Moments, shrinkage: float
) -> DataFrame:
    """Return each category's row count, centered numeric sums and co-occurring indicator counts.

    A category's effect is its residual sum times its ``weight``. A constant column has weight 0.
    """
    features = moments.features
    category = col(column).cast("string").alias("code")
    numeric_cols = [
        features.label,
        *(term.column for term in moments.terms[: moments.numbers - 1]),
    ]
    centered = (
        col(name) - mean
        for name, mean in zip(numeric_cols, moments.mean.tolist(), strict=False)
    )
    count = F.count("*").cast("double")
    weight = when(
        count < moments.n, 1 / (count + shrinkage * count * (1 - count / moments.n))
    )
    numeric_sums_df = df.groupBy(category).agg(
        weight.otherwise(0.0).alias("weight"),
        sequence(lit(0), lit(len(numeric_cols))).alias("slots"),
        array(count, *map(F.sum, centered)).alias("values"),
    )
    if not features.categorical:
        return numeric_sums_df

    indicators = list(enumerate(moments.terms, 2))[moments.numbers - 1 :]
    slot_lookup = (
        (features.categorical.index(t.column), t.code, slot) for slot, t in indicators
    )
    slot_lookup = create_local_df(
        df.sparkSession, slot_lookup, "role int, other string, slot int"
    )
    unpivoted = stack(
        (col(name).cast("string") for name in features.categorical), "role", "other"
    )
    pair_counts = (
        df.select(category, unpivoted)
        .groupBy("code", "role", "other")
        .agg(count.alias("n"))
    )
    # collect_list does not reduce the data, so it is cheaper after the shuffle than before it.
    pair_counts = (
        pair_counts.join(broadcast(slot_lookup), ["role", "other"])
        .repartition("code")
        .groupBy("code")
    )
    joined_df = numeric_sums_df.join(
        pair_counts.agg(collect_list(struct("slot", "n")).alias("met")), "code"
    )
    combined_cols = {
        "slots": concat("slots", "met.slot"),
        "values": concat("values", "met.n"),
    }
    return joined_df.withColumns(combined_cols).drop("met")
