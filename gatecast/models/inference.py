"""Standard errors and diagnostics for least-squares coefficients, computed in two passes.

The first pass computes the centred co-moments, which determine the fit. The second sums the
residual scores within each cluster, such as a day on which weather delays all flights alike. The
cluster-robust variance (Liang and Zeger, 1986) is also aggregated in Spark, so there is no limit on
the number or size of clusters.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatecast.models.features import Features
from gatecast.operators.comoments import summarise_pairs
from gatecast.operators.frames import create_local_df

STATISTICS = ("coefficient", "std_error", "t_value", "cluster_std_error", "vif")

# Variance fractions below which features are treated as collinear and a fit as perfect.
_DEPENDENT, _PERFECT = 1e-12, 1e-22


def compute_coefficient_table(
    df: DataFrame, features: Features, cluster_cols: Sequence[str]
) -> DataFrame:
    """Return ``n_train`` and the ``STATISTICS`` for each ``term`` (intercept or numeric feature).

    The fit is unregularised and uses only complete rows. ``std_error`` assumes independent errors,
    while ``cluster_std_error`` allows correlated errors among rows with the same ``cluster_cols``.
    ``vif`` is the variance inflation factor. Constant features are excluded from the fit and get
    null statistics. All statistics are null if the terms are collinear or there are too few rows.
    """
    if features.categorical:
        raise ValueError(
            "A full set of indicators depends on the intercept; use numbers only."
        )
    n, stats_by_term = _compute_statistics(
        df.filter(features.complete()), features, cluster_cols
    )
    missing_stats = [np.nan] * len(STATISTICS)
    rows = (
        (
            term,
            n,
            *(
                float(v) if np.isfinite(v) else None
                for v in stats_by_term.get(term, missing_stats)
            ),
        )
        for term in ("intercept", *features.numeric)
    )
    stats_schema = ", ".join(f"{name} double" for name in STATISTICS)
    return create_local_df(
        df.sparkSession, rows, f"term string, n_train bigint, {stats_schema}"
    )


def _compute_statistics(
    df: DataFrame, features: Features, cluster_cols: Sequence[str]
) -> tuple[int, dict]:
    columns = [features.label, *features.numeric]
    moments = summarise_pairs(df, columns).numbers
    n = int(moments.n[0, 0])
    minimums = moments.low.diagonal()
    mean_offsets = moments.rise.diagonal()
    feature_indexes = [
        i for i in range(1, len(columns)) if minimums[i] < moments.high[i, i]
    ]
    correlations = moments.correlations()[np.ix_(feature_indexes, feature_indexes)]
    if (
        n <= len(feature_indexes) + 1
        or np.linalg.eigvalsh(correlations).min(initial=1) < _DEPENDENT
    ):
        return n, {}
    inv_correlations = np.linalg.inv(correlations)
    norms = np.sqrt(moments.squares.diagonal()[feature_indexes])
    inv_gram = inv_correlations / np.outer(norms, norms)
    slopes = inv_gram @ moments.products[feature_indexes, 0]
    means = (minimums + mean_offsets)[feature_indexes]
    coefficients = np.append(minimums[0] + mean_offsets[0] - means @ slopes, slopes)

    # Each row maps a cluster's scores (intercept and centred features) to its influence on a term.
    influence_matrix = np.vstack(
        [
            np.append(1 / n, -means @ inv_gram),
            np.c_[np.zeros(len(feature_indexes)), inv_gram],
        ]
    )
    centred_exprs = [
        f"(`{columns[i]}` - {_sql_double_literal(minimums[i])} - {_sql_double_literal(mean_offsets[i])})"
        for i in (0, *feature_indexes)
    ]
    residual = F.expr(_build_weighted_sum_sql(np.append(1, -slopes), centred_exprs))
    score_exprs = {
        f"_score{i}": f"sum(_residual * {x})"
        for i, x in enumerate(["1", *centred_exprs[1:]])
    }
    score_cols = (F.expr(expr).alias(name) for name, expr in score_exprs.items())
    by_cluster = df.withColumn("_residual", residual).groupBy(*cluster_cols)
    by_cluster = by_cluster.agg(
        F.expr("sum(_residual * _residual)").alias("_squares"), *score_cols
    )
    cluster_variances = (
        F.expr(f"sum(pow({_build_weighted_sum_sql(weights, score_exprs)}, 2))")
        for weights in influence_matrix
    )
    sums_of_squares = np.array(
        by_cluster.agg(F.sum("_squares"), *cluster_variances).first()
    )
    sums_of_squares *= sums_of_squares[0] > _PERFECT * moments.squares[0, 0]

    residual_variance = sums_of_squares[0] / (n - len(coefficients))
    std_errors = np.sqrt(
        residual_variance
        * np.append(1 / n + means @ inv_gram @ means, inv_gram.diagonal())
    )
    t_values = coefficients / np.where(std_errors > 0, std_errors, np.nan)
    vifs = np.append(np.nan, inv_correlations.diagonal())
    stats = np.column_stack(
        [coefficients, std_errors, t_values, np.sqrt(sums_of_squares[1:]), vifs]
    )
    return n, dict(
        zip(["intercept", *(columns[i] for i in feature_indexes)], stats, strict=True)
    )


def _sql_double_literal(value: float) -> str:
    return f"({float(value)!r}D)"


def _build_weighted_sum_sql(weights: np.ndarray, terms: Sequence[str]) -> str:
    return " + ".join(
        f"{_sql_double_literal(w)} * {term}"
        for w, term in zip(weights, terms, strict=True)
    )
