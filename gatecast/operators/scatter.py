"""Scatter plot and trend line data, aggregated or sampled down to a plottable size."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    regr_intercept,
    regr_slope,
    var_pop,
    when,
)

from gatecast.functions.hashing import random_bits
from gatecast.functions.numbers import is_finite, round_down
from gatecast.operators.bootstrap import (
    aggregate_blocks,
    percentile_interval,
    compute_bootstrap_sums,
)
from gatecast.operators.frames import create_local_df
from gatecast.storage.shared import checkpoint

_SAMPLE_SEED = 12348


def points(df: DataFrame, x: str, y: str) -> DataFrame:
    """Filter to rows where both coordinates are finite."""
    return df.filter(is_finite(col(x)) & is_finite(col(y)))


def fit_trend_line(df: DataFrame, x: str, y: str) -> DataFrame:
    """Fit a least-squares line.

    Returns one row with ``n``, ``slope``, ``intercept``, ``x_min`` and ``x_max``.
    """
    x_min = F.min(x).cast("double")
    x_max = F.max(x).cast("double")
    return points(df, x, y).agg(
        count("*").alias("n"),
        when(x_min < x_max, regr_slope(y, x)).alias("slope"),
        when(x_min < x_max, regr_intercept(y, x)).alias("intercept"),
        x_min.alias("x_min"),
        x_max.alias("x_max"),
    )


@dataclass(frozen=True)
class ConfidenceBandConfig:
    """Grid size, confidence level and number of bootstrap resamples for a confidence band."""

    points: int = 100
    level: float = 0.95
    resamples: int = 1000


def bootstrap_trend_band(
    df: DataFrame,
    x: str,
    y: str,
    key_col: str,
    config: ConfidenceBandConfig = ConfidenceBandConfig(),
) -> DataFrame:
    """Return the trend line's ``fit`` and bootstrap confidence bounds on an evenly spaced x grid.

    The result is empty unless x has at least two distinct values.
    """
    x_col = col(x).cast("double")
    y_col = col(y).cast("double")
    moments = (
        count("*"),
        avg(x_col),
        avg(y_col),
        var_pop(x_col),
        covar_pop(x_col, y_col),
    )
    blocks = aggregate_blocks(
        points(df, x, y), key_col, [F.min(x_col), F.max(x_col), *moments]
    )
    min_x, max_x, n, mean_x, mean_y, variance, covariance = blocks.T
    schema = "point int, x double, fit double, lower double, upper double"
    if not len(blocks) or min_x.min() == max_x.max():
        return create_local_df(df.sparkSession, [], schema)
    # Sums centred on the median block mean can be resampled without losing precision to a large offset.
    centre = np.median(mean_x)
    grid = np.linspace(min_x.min(), max_x.max(), config.points)
    centred_x = mean_x - centre
    means = (
        np.ones_like(n),
        centred_x,
        mean_y,
        variance + centred_x * centred_x,
        covariance + centred_x * mean_y,
    )
    sums = np.column_stack(means) * n[:, None]
    (fit,) = _fit_lines_on_grid(sums.sum(axis=0, keepdims=True), grid - centre)
    bootstrap_fits = _fit_lines_on_grid(
        compute_bootstrap_sums(sums, config.resamples), grid - centre
    )
    columns = (
        range(config.points),
        grid,
        fit,
        *percentile_interval(bootstrap_fits, config.level),
    )
    return create_local_df(df.sparkSession, zip(*columns, strict=True), schema)


def scatter_density(
    df: DataFrame, x: str, y: str, x_step: int, y_step: int
) -> DataFrame:
    """Count the points ``n`` in each 2D bin, keyed by its lower edges ``x_from`` and ``y_from``."""
    x_from = round_down(col(x), x_step).alias("x_from")
    y_from = round_down(col(y), y_step).alias("y_from")
    return points(df, x, y).groupBy(x_from, y_from).agg(count("*").alias("n"))


def uniform_sample(df: DataFrame, key_col: str, size: int) -> DataFrame:
    """Return the ``size`` rows with the lowest key hashes, or all rows if there are fewer.

    A plain top-k would send ``size`` rows from every task to a single partition. To avoid that,
    rows are pre-filtered by a hash threshold estimated from the row count.
    """
    normalised_hash = random_bits(col(key_col), _SAMPLE_SEED) / 2.0**64 + 0.5
    threshold = (size + 10 * math.sqrt(size) + 50) / max(df.count(), 1)
    while True:
        sample_df = checkpoint(
            df.filter(normalised_hash <= threshold)
            .orderBy(normalised_hash, key_col)
            .limit(size)
        )
        if threshold >= 1 or sample_df.count() == size:
            return sample_df
        threshold *= 2


def _fit_lines_on_grid(sums: np.ndarray, grid: np.ndarray) -> np.ndarray:
    """Evaluate a least-squares fit on the grid per row of (n, x, y, xx, xy) sums; NaN if undefined."""
    n, x, y, xx, xy = sums.T[:, :, None]
    denominator = n * xx - x * x
    slope = (n * xy - x * y) / np.where(denominator > 0, denominator, np.nan)
    return y / n + slope * (grid - x / n)
