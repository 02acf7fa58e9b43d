"""Correlation analysis and correlation-based feature selection."""

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    greatest,
    grouping,
    least,
    lit,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from gatecast.functions.numbers import finite_or_null
from gatecast.operators.comoments import Summary, report_by_group, summarise_pairs
from gatecast.operators.frames import (
    create_local_df,
    name_at_position,
    stack,
    fill_missing_summary_rows,
)
from gatecast.operators.joins import lookup_join
from gatecast.operators.profile import numeric_columns
from gatecast.operators.ranks import centred_rank, add_cumulative_counts
from gatecast.session import register_pickle_by_value
from gatecast.storage.shared import checkpoint

register_pickle_by_value(__name__)

# A feature is weak if its absolute correlation with the label is below this value.
WEAK_THRESHOLD = 0.1
# Two features are redundant if their absolute correlation is at least this value.
REDUNDANCY_THRESHOLD = 0.9

_AXES = ("x", "y")
_PAIRS_DDL = "col_a string, col_b string, n bigint, r double"
_VERDICTS_DDL = "column_name string, verdict string, twin string, label_r double"


def correlation_matrix(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute Pearson's ``r`` for every ordered pair ``col_a``, ``col_b`` in a single scan.

    Each pair uses the ``n`` rows where both values are present, and ``r`` is null if either column
    is constant on them. Pairs are centred on their own rows, so other rows cannot reduce precision.
    """
    columns = list(numeric_columns(df) if columns is None else columns)
    return correlation_matrix_from_summary(
        df.sparkSession, summarise_pairs(df, columns), columns
    )


def correlation_matrix_from_summary(
    spark: SparkSession, summary: Summary, columns: Sequence[str]
) -> DataFrame:
    """Build the ``correlation_matrix`` from a precomputed ``summary`` of ``columns``."""
    return create_local_df(spark, _build_correlation_rows(columns, summary), _PAIRS_DDL)


def correlation_matrix_by_group(
    df: DataFrame, group_col: str, columns: Sequence[str]
) -> DataFrame:
    """Compute the ``correlation_matrix`` of each group, including null, in a single scan."""
    return report_by_group(
        df,
        group_col,
        columns,
        (),
        partial(_build_correlation_rows, columns),
        _PAIRS_DDL,
    )


def correlations_by_group(
    df: DataFrame, columns: Sequence[str], label: str, group_col: str
) -> DataFrame:
    """Correlate each column with the label, per group (``r``) and overall (``overall_r``).

    ``n`` counts the group's rows where both values are present. Null forms its own group. A
    correlation is null if the column or the label is constant on the rows it covers.
    """
    x, y = col("x"), col("y")
    stacked = stack((finite_or_null(col(c)) for c in columns), "column_name", "x")
    pairs = df.select(group_col, finite_or_null(col(label)).alias("y"), stacked)
    pairs = pairs.withColumns(
        {"x": when(y.isNotNull(), x), "y": when(x.isNotNull(), y)}
    )
    r = regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x))
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    corr_df = pairs.groupingSets(
        [["column_name", group_col], ["column_name"]], "column_name", group_col
    ).agg(
        (grouping(group_col) == 1).alias("is_total"),
        count(x).alias("n"),
        when(has_variance, greatest(least(r, lit(1.0)), lit(-1.0))).alias("r"),
    )
    corr_df = checkpoint(corr_df)
    overall = corr_df.filter("is_total").select(
        "column_name", col("r").alias("overall_r")
    )
    by_group = corr_df.filter(~col("is_total")).join(overall, "column_name")
    return by_group.select(
        group_col, name_at_position("column_name", columns), "n", "r", "overall_r"
    )


def rank_correlations(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Compute Spearman's ``rho`` of each column with the label, over the ``n`` rows with both.

    Ranks are derived from distinct value counts, which avoids sorting the individual rows.
    """
    stacked = stack((finite_or_null(col(c)) for c in columns), "column_name", "x")
    pairs = df.select(finite_or_null(col(label)).alias("y"), stacked).dropna()
    pair_counts = checkpoint(
        pairs.groupBy("column_name", "x", "y").agg(count("*").alias("n"))
    )

    axis_values = pair_counts.select(
        "column_name", "n", stack(map(col, _AXES), "axis", "v")
    )
    histogram = axis_values.groupBy("column_name", "axis", "v").agg(
        F.sum("n").alias("n")
    )
    ranks = add_cumulative_counts(histogram, ["column_name", "axis"], "v")
    ranks = checkpoint(
        ranks.select("column_name", "axis", "v", centred_rank().alias("rank"))
    )
    for position, axis in enumerate(_AXES):
        axis_ranks = ranks.filter(col("axis") == position).drop("axis")
        pair_counts = lookup_join(
            pair_counts,
            axis_ranks.toDF("column_name", axis, f"{axis}_rank"),
            ["column_name", axis],
        )

    def sum_products(a: str, b: str) -> Column:
        return F.sum(col("n") * col(f"{a}_rank") * col(f"{b}_rank"))

    rho = try_divide(
        sum_products("x", "y"), sqrt(sum_products("x", "x") * sum_products("y", "y"))
    )
    corr_df = pair_counts.groupBy("column_name").agg(
        F.sum("n").alias("n"), rho.alias("rho")
    )
    return fill_missing_summary_rows(corr_df, "column_name", columns, ["n"])


def eta_squared_by_category(
    df: DataFrame, categories: Mapping[str, Column], label: str
) -> DataFrame:
    """Compute ``eta_squared``, the fraction of label variance explained by each ``category``.

    Each category uses the ``n`` rows with a label and a level; ``levels`` counts distinct levels.
    """
    string_cols = (level.cast("string") for level in categories.values())
    y, n, mean = col("y"), col("n"), col("mean")
    level_stats = (
        df.select(
            finite_or_null(col(label)).alias("y"),
            stack(string_cols, "category", "level"),
        )
        .dropna()
        .groupBy("category", "level")
        .agg(
            count("*").alias("n"),
            avg(y).alias("mean"),
            var_pop(y).alias("variance"),
            F.min(y).alias("low"),
            F.max(y).alias("high"),
        )
    )
    level_stats = checkpoint(level_stats)
    overall = level_stats.groupBy("category").agg(
        (F.sum(n * mean) / F.sum(n)).alias("overall")
    )
    level_stats = level_stats.join(broadcast(overall), "category")
    ss_between = F.sum(n * F.pow(mean - col("overall"), 2))
    eta_squared = try_divide(ss_between, ss_between + F.sum(n * col("variance")))
    category_stats = level_stats.groupBy("category").agg(
        F.sum(n).alias("n"),
        count("*").alias("levels"),
        when(F.min("low") < F.max("high"), eta_squared).alias("eta_squared"),
    )
    return fill_missing_summary_rows(
        category_stats, "category", list(categories), ["n", "levels"]
    )


def screen_features(
    df: DataFrame,
    label: str,
    numeric: Sequence[str],
    text: Sequence[str] = (),
    redundant: float = REDUNDANCY_THRESHOLD,
    weak: float = WEAK_THRESHOLD,
) -> DataFrame:
    """Assign each candidate feature the first matching ``verdict``, using a single scan.

    ``constant``: it has at most one distinct value. ``redundant``: its absolute correlation with an
    earlier candidate, reported in ``twin``, is at least ``redundant``. ``weak``: its correlation
    with the label, ``label_r``, is undefined or below ``weak`` in magnitude. Otherwise ``kept``.
    Text columns can only be ``constant`` or ``kept``.
    """
    summary = summarise_pairs(df, [*numeric, label], text)
    return screen_features_from_summary(
        df.sparkSession, summary, numeric, text, redundant, weak
    )


def screen_features_by_group(
    df: DataFrame,
    group_col: str,
    label: str,
    numeric: Sequence[str],
    text: Sequence[str] = (),
    redundant: float = REDUNDANCY_THRESHOLD,
    weak: float = WEAK_THRESHOLD,
) -> DataFrame:
    """Run ``screen_features`` independently for each group, including null, in a single scan."""
    build_report = partial(_build_verdict_rows, numeric, text, redundant, weak)
    return report_by_group(
        df, group_col, [*numeric, label], text, build_report, _VERDICTS_DDL
    )


def screen_features_from_summary(
    spark: SparkSession,
    summary: Summary,
    numeric: Sequence[str],
    text: Sequence[str] = (),
    redundant: float = REDUNDANCY_THRESHOLD,
    weak: float = WEAK_THRESHOLD,
) -> DataFrame:
    """Run ``screen_features`` on a precomputed ``summary`` of ``numeric`` followed by the label."""
    return create_local_df(
        spark,
        _build_verdict_rows(numeric, text, redundant, weak, summary),
        _VERDICTS_DDL,
    )


def _build_correlation_rows(columns: Sequence[str], summary: Summary) -> list[tuple]:
    n = summary.numbers.n.tolist()
    r = summary.numbers.correlations()
    return [
        (col_a, col_b, n[a][b], _nan_to_none(r[a, b]))
        for a, col_a in enumerate(columns)
        for b, col_b in enumerate(columns)
    ]


def _build_verdict_rows(
    numeric: Sequence[str],
    text: Sequence[str],
    redundant: float,
    weak: float,
    summary: Summary,
) -> list[tuple]:
    moments, examples = summary
    r = moments.correlations()

    def classify_feature(idx: int) -> tuple[str, str | None]:
        if not moments.low[idx, idx] < moments.high[idx, idx]:
            return "constant", None
        if len(correlated_indices := np.flatnonzero(np.abs(r[idx, :idx]) >= redundant)):
            return "redundant", numeric[correlated_indices[0]]
        return "kept" if abs(r[idx, -1]) >= weak else "weak", None

    verdicts = [
        (name, *classify_feature(i), _nan_to_none(r[i, -1]))
        for i, name in enumerate(numeric)
    ]
    for name, values in zip(text, examples, strict=True):
        verdicts.append((name, "kept" if len(values) > 1 else "constant", None, None))
    return verdicts


def _nan_to_none(r: float) -> float | None:
    return None if np.isnan(r) else float(r)
