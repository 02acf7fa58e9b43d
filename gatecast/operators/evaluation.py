"""Model evaluation. Scored DataFrames have ``label`` and ``prediction`` columns."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    floor,
    grouping,
    lit,
    row_number,
    sqrt,
    struct,
    try_divide,
    when,
)

from gatecast.functions.metrics import REGRESSION_METRICS, metrics
from gatecast.functions.numbers import is_finite, round_down
from gatecast.operators.bootstrap import (
    aggregate_blocks,
    percentile_interval,
    compute_bootstrap_sums,
)
from gatecast.operators.frames import (
    create_local_df,
    name_at_position,
    unpivot_aggregates,
    stack,
)
from gatecast.operators.profile import approximate_quantiles, format_period
from gatecast.operators.ranks import add_cumulative_counts, value_at_rank
from gatecast.storage.shared import checkpoint


def score(model: Transformer, rows: DataFrame, label: str) -> DataFrame:
    """Return the labelled rows the model can score, with ``label`` and ``prediction`` added."""
    scored_df = model.transform(rows.filter(is_finite(col(label))))
    return scored_df.select(
        *rows.columns, col(label).cast("double").alias("label"), "prediction"
    )


def score_models(
    models: Mapping[str, Transformer], rows: DataFrame, label: str
) -> DataFrame:
    """Return the labelled rows all models can score, with ``label`` and one column per model."""
    rows = rows.filter(is_finite(col(label)))
    for name, model in models.items():
        rows = model.transform(rows).select(
            *rows.columns, col("prediction").alias(name)
        )
    return rows.withColumn("label", col(label).cast("double"))


def regression_metrics(
    scored_df: DataFrame, label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """Return a single row with ``n``, ``rmse``, ``mae``, ``r2`` and ``explained_variance``."""
    return scored_df.agg(*metrics(REGRESSION_METRICS, label, prediction))


def metrics_by_period(scored_df: DataFrame, period_col: str) -> DataFrame:
    """Compute metrics per period, plus an ``all`` row that is present even for empty input."""
    pairs = scored_df.select(period_col, "label", "prediction")
    null_row_df = create_local_df(
        scored_df.sparkSession, [[None] * 3], pairs.schema.toDDL()
    )
    is_total = grouping(period_col) == 1
    metrics_df = (
        pairs.union(null_row_df)
        .rollup(period_col)
        .agg(is_total.alias("is_total"), *metrics())
    )
    return metrics_df.filter(col("is_total") | (col("n") > 0)).select(
        format_period(col(period_col), col("is_total")).alias("period"),
        *REGRESSION_METRICS,
    )


def compare_predictions(
    scored_df: DataFrame,
    prediction_cols: Sequence[str],
    name_col: str,
    metric_names: Sequence[str] = REGRESSION_METRICS,
) -> DataFrame:
    """Return one row of metrics per prediction column, identified by its name in ``name_col``."""
    structs = (
        struct(lit(p).alias(name_col), *metrics(metric_names, "label", p))
        for p in prediction_cols
    )
    return unpivot_aggregates(scored_df, structs)


def aggregate_errors(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate errors by ``group_cols`` into sums that can be rolled up to any coarser grain."""
    error = col("prediction") - col("label")
    return scored_df.groupBy(*group_cols).agg(
        count(error).alias("n"),
        F.sum(error * error).alias("squared"),
        F.sum(F.abs(error)).alias("absolute"),
        F.sum(error).alias("signed"),
    )


def error_by_segment(
    totals_df: DataFrame, dimensions: Mapping[str, Column]
) -> DataFrame:
    """Roll up ``aggregate_errors`` to ``n``, ``rmse``, ``mae`` and ``bias`` for each segment."""
    segments = (segment.cast("string") for segment in dimensions.values())
    n = F.sum("n")
    return (
        totals_df.select("*", stack(segments, "dimension", "segment"))
        .groupBy("dimension", "segment")
        .agg(
            n.alias("n"),
            sqrt(F.sum("squared") / n).alias("rmse"),
            (F.sum("absolute") / n).alias("mae"),
            (F.sum("signed") / n).alias("bias"),
        )
        .withColumn("dimension", name_at_position("dimension", dimensions))
    )


def calibration_curve(scored_df: DataFrame, bin_width: int) -> DataFrame:
    """Compare the mean prediction with the mean label in prediction bins of ``bin_width``."""
    return scored_df.groupBy(
        round_down(col("prediction"), bin_width).alias("band_start")
    ).agg(
        count("*").alias("n"),
        avg("prediction").alias("mean_prediction"),
        avg("label").alias("mean_label"),
        *metrics(["rmse"]),
    )


def precision_recall_curve(scored_df: DataFrame, late_threshold: float) -> DataFrame:
    """Compute precision, recall and false positive rate at each integer prediction ``threshold``.

    A row is positive if its label is at least ``late_threshold``. ``warned`` counts the rows
    predicted at or above ``threshold``, and ``caught`` counts the true positives among them.
    """
    histogram = scored_df.groupBy(floor("prediction").alias("threshold")).agg(
        count("*").alias("all"), count_if(col("label") >= late_threshold).alias("late")
    )
    count_cols = ("all", "late")
    keyed_histogram = histogram.withColumn("curve", lit(0))
    cumulative_df = add_cumulative_counts(
        keyed_histogram, ["curve"], "threshold", count_cols
    )
    predicted_positives, true_positives = (
        col(f"{c}_total") - col(f"{c}_upto") + col(c) for c in count_cols
    )
    actual_negatives = col("all_total") - col("late_total")
    return cumulative_df.select(
        "threshold",
        predicted_positives.alias("warned"),
        true_positives.alias("caught"),
        try_divide(true_positives, predicted_positives).alias("precision"),
        try_divide(true_positives, "late_total").alias("recall"),
        try_divide(predicted_positives - true_positives, actual_negatives).alias(
            "false_alarm_rate"
        ),
    )


def top_errors_by_group(
    scored_df: DataFrame, group_col: str, key_col: str, top_n: int
) -> DataFrame:
    """Return the ``top_n`` rows per group by absolute error, with ``error_rank`` added.

    Ties are broken by ``key_col``. Spark applies the limit in each task before the shuffle, so a
    skewed group such as a hub airport is never fully sorted in a single task.
    """
    abs_error_desc = F.abs(col("prediction") - col("label")).desc()
    rank = row_number().over(
        Window.partitionBy(group_col).orderBy(abs_error_desc, key_col)
    )
    return scored_df.withColumn("error_rank", rank).filter(col("error_rank") <= top_n)


def error_quantiles(
    scored_df: DataFrame, group_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``n`` and the named approximate quantiles of the absolute error for each group."""
    abs_error = F.abs(col("prediction") - col("label"))
    return scored_df.groupBy(group_col).agg(
        count("*").alias("n"), *approximate_quantiles(abs_error, quantiles)
    )


def interval_coverage(
    scored_df: DataFrame,
    group_col: str,
    is_training: Column,
    percentiles: tuple[int, int] = (5, 95),
) -> DataFrame:
    """Compute each group's training residual interval and its coverage of the test residuals.

    ``low`` and ``high`` are the exact nearest-rank ``percentiles`` of the training residuals.
    Both splits share one histogram, so the input is scanned once and never joined.
    """
    residual = (col("label") - col("prediction")).alias("residual")
    histogram = scored_df.groupBy(group_col, residual).agg(
        count_if(is_training).alias("train"), count_if(~is_training).alias("test")
    )
    cumulative_df = add_cumulative_counts(
        checkpoint(histogram), [group_col], "residual", ["train", "test"]
    )
    low_rank, high_rank = (
        expr(f"(train_total * {percent} + 99) div 100") for percent in percentiles
    )
    in_interval = (col("train_upto") >= low_rank) & (
        col("train_upto") - col("train") < high_rank
    )
    n = F.sum("test")
    covered = F.sum(when(in_interval, col("test")).otherwise(0))
    return (
        cumulative_df.filter(col("train_total") > 0)
        .groupBy(group_col)
        .agg(
            F.sum("train").alias("n_train"),
            value_at_rank("residual", low_rank, "train").alias("low"),
            value_at_rank("residual", high_rank, "train").alias("high"),
            n.alias("n"),
            covered.alias("covered"),
            try_divide(covered, n).alias("coverage"),
        )
    )


def bootstrap_rmse_difference(
    scored_df: DataFrame,
    first_col: str,
    second_col: str,
    key_col: str,
    confidence: float = 0.95,
    resamples: int = 1000,
) -> tuple[int, float | None, float | None, float | None, float | None]:
    """Return the row count, both columns' RMSE, and a bootstrap interval for first minus second."""
    squared_errors = (
        F.sum(F.pow(col(name) - col("label"), 2)) for name in (first_col, second_col)
    )
    blocks = aggregate_blocks(scored_df, key_col, [count("*"), *squared_errors])
    if not len(blocks):
        return 0, None, None, None, None
    n, *totals = blocks.sum(axis=0).tolist()
    resampled = compute_bootstrap_sums(blocks, resamples)
    rmse_samples = np.sqrt(resampled[:, 1:] / resampled[:, :1])
    low, high = percentile_interval(
        rmse_samples[:, 0] - rmse_samples[:, 1], confidence
    ).tolist()
    return int(n), *((total / n) ** 0.5 for total in totals), low, high
