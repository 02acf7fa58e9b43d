"""Column profiling and summary statistics, each computed in a single scan."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    percentile_approx,
    size,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from gatecast.functions.numbers import finite_or_null
from gatecast.operators.frames import (
    name_at_position,
    unpivot_aggregates,
    stack,
    fill_missing_summary_rows,
)
from gatecast.operators.joins import join_null_safe
from gatecast.operators.ranks import quantile, add_cumulative_counts

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# HyperLogLog sketches use 2^15 registers, for a standard error of 0.6% on distinct counts.
_SKETCH_LG_CONFIG_K = 15


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def format_period(period: Column, is_total: Column) -> Column:
    """Format a period for reports: its value, ``unknown`` if null, or ``all`` for the total."""
    return when(is_total, "all").otherwise(
        coalesce(period.cast("string"), lit("unknown"))
    )


def preview(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, which is required as DataFrames are unordered.

    The sort column is scanned first to find a cutoff, which then filters the full-width scan.
    """
    first_keys = df.select(order_by).orderBy(order_by).limit(n)
    (cutoff,) = first_keys.agg(F.max(order_by)).first()
    return (
        df.filter(isnull(order_by) | (col(order_by) <= cutoff))
        .orderBy(order_by)
        .limit(n)
    )


def table_profile(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and ``non_null`` count, with the total ``n_rows``."""
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("column_no"),
            lit(data_type).alias("data_type"),
            count("*").alias("n_rows"),
            count(name).alias("non_null"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, 1)
    )
    return unpivot_aggregates(df, column_stats)


def count_missing_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows (``n``) per combination of null columns (``missing``, of size ``n_missing``).

    This shows why pairs in a correlation matrix use different rows, and which rows a model drops.
    """
    pattern_counts = df.groupBy(
        *(isnull(name).alias(f"_{i}") for i, name in enumerate(columns))
    ).count()
    missing_names = array_compact(
        array(*(when(col(f"_{i}"), c) for i, c in enumerate(columns)))
    )
    count_cols = size(missing_names).alias("n_missing"), col("count").alias("n")
    return pattern_counts.select(
        array_join(missing_names, ",").alias("missing"), *count_cols
    )


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute each column's count, mean, sample stddev, min, max and exact interpolated quartiles."""
    columns = numeric_columns(df) if columns is None else columns
    values = df.select(
        stack((finite_or_null(col(c)) for c in columns), "column_name", "value")
    )
    histogram = (
        values.dropna().groupBy("column_name", "value").agg(count("*").alias("n"))
    )
    value, n = col("value"), F.sum("n")
    means = histogram.groupBy("column_name").agg(
        (F.sum(value * col("n")) / n).alias("mean")
    )
    raw_sum_squares = F.sum(F.pow(value - col("mean"), 2) * col("n"))
    sum_squares = when(F.min(value) < F.max(value), raw_sum_squares).otherwise(0.0)
    stats_df = (
        join_null_safe(
            add_cumulative_counts(histogram, ["column_name"], "value"),
            means,
            ["column_name"],
        )
        .groupBy("column_name")
        .agg(
            n.alias("n"),
            F.max("mean").alias("mean"),
            sqrt(try_divide(sum_squares, n - 1)).alias("sd"),
            F.min(value).alias("minimum"),
            *(
                quantile("value", probability).alias(name)
                for name, probability in QUARTILES.items()
            ),
            F.max(value).alias("maximum"),
        )
    )
    return fill_missing_summary_rows(stats_df, "column_name", columns, ["n"])


def approximate_quantiles(
    value: Column, quantiles: Mapping[str, float]
) -> list[Column]:
    """Return one aggregate per named quantile, all sharing a mergeable sketch of bounded size."""
    estimates = percentile_approx(
        value.cast("double"), list(quantiles.values()), QUANTILE_ACCURACY
    )
    return [
        get(estimates, position).alias(name) for position, name in enumerate(quantiles)
    ]


def describe_by(
    df: DataFrame,
    group_col: str,
    columns: Sequence[str],
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute exact counts and mean, plus approximate ``quantiles``, for each group and column."""
    summaries = (
        struct(
            lit(column).alias("column_name"),
            count(column).alias("n"),
            (count("*") - count(column)).alias("n_null"),
            avg(column).alias("mean"),
            *approximate_quantiles(col(column), quantiles),
        )
        for column in columns
    )
    return unpivot_aggregates(df, summaries, [group_col])


def distinct_counts(
    df: DataFrame, period_col: str, categories: Mapping[str, Column]
) -> DataFrame:
    """Compute each category's non-null ``n`` and approximate ``n_distinct``, by period and overall.

    The total merges the per-period HyperLogLog sketches, so each row is sketched only once.
    """

    def build_sketch(name: str, value: Column) -> Column:
        # Hash values first, because the sketch would otherwise ignore empty strings.
        hashed = when(value.isNotNull(), xxhash64(value))
        return struct(
            lit(name).alias("category"),
            count(value).alias("n"),
            hll_sketch_agg(hashed, _SKETCH_LG_CONFIG_K).alias("sketch"),
        )

    by_period = unpivot_aggregates(
        df, (build_sketch(*category) for category in categories.items()), [period_col]
    )
    period_labels = explode(
        array(format_period(col(period_col), lit(False)), lit("all"))
    )
    sketches_df = by_period.select(
        period_labels.alias("period"), "category", "n", "sketch"
    )
    # Placeholder rows ensure the totals appear in the result even when the input is empty.
    placeholder_df = df.sparkSession.range(1).select(
        lit("all").alias("period"),
        explode(lit(list(categories))).alias("category"),
        lit(0).alias("n"),
    )
    estimate = when(
        F.sum("n") > 0, hll_sketch_estimate(hll_union_agg("sketch"))
    ).otherwise(0)
    return (
        sketches_df.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("period", "category")
        .agg(F.sum("n").alias("n"), estimate.alias("n_distinct"))
    )


def mean_by_level(
    df: DataFrame, dimensions: Mapping[str, Column], value_col: str
) -> DataFrame:
    """Compute ``n``, ``mean`` and sample ``sd`` for each ``level`` of each ``dimension``."""
    stacked = stack(dimensions.values(), "dimension", "level")
    levels = df.filter(col(value_col).isNotNull()).select(value_col, stacked)
    means = levels.groupBy("dimension", "level").agg(
        count("*").alias("n"),
        avg(value_col).alias("mean"),
        stddev_samp(value_col).alias("sd"),
    )
    return means.withColumn("dimension", name_at_position("dimension", dimensions))


def compute_feature_drift(
    history_df: DataFrame, live_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare historical and live data per ``feature``: counts, means and Kolmogorov-Smirnov distance."""
    sides = ("history", "live")
    values = stack((finite_or_null(col(c)) for c in columns), "feature", "value")
    combined_df = history_df.select(lit("history").alias("side"), values).union(
        live_df.select(lit("live").alias("side"), values)
    )
    counts = (count_if(col("side") == side).alias(side) for side in sides)
    histogram = combined_df.dropna().groupBy("feature", "value").agg(*counts)

    cdfs = [try_divide(f"{side}_upto", f"{side}_total") for side in sides]
    means = (try_divide(F.sum(col("value") * col(side)), F.sum(side)) for side in sides)
    drift_df = (
        add_cumulative_counts(histogram, ["feature"], "value", sides)
        .groupBy("feature")
        .agg(
            *(F.sum(side).alias(f"n_{side}") for side in sides),
            *(
                mean.alias(f"mean_{side}")
                for mean, side in zip(means, sides, strict=True)
            ),
            F.max(F.abs(cdfs[0] - cdfs[1])).alias("ks"),
        )
    )
    return fill_missing_summary_rows(
        drift_df, "feature", columns, ["n_history", "n_live"]
    )
