"""Exploratory analysis of the flights: data profiling, correlations and plot data.

These reports use all flights, including unlabelled ones, but only the columns known at take-off.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit

from gatecast.dictionary import (
    ALLOWED_NUMERIC_FIELDS,
    ALLOWED_STRING_FIELDS,
    CANDIDATE_FEATURES,
    KEY_COLUMN,
    LABEL_COLUMN,
)
from gatecast.jobs.exploration import (
    MILES_PER_CELL,
    MINUTES_PER_CELL,
    X,
    Y,
    run_exploration_job,
)
from gatecast.operators import correlation, profile, scatter
from gatecast.plans import inputs
from gatecast.plans.preparation import allowed_columns
from gatecast.storage.shared import resolve_output_dir

SAMPLE_SIZE = 10_000

_CALENDAR_COLUMNS = ("flight_year", "flight_month", "day_of_month", "day_of_week")

# Of two highly correlated columns, the first listed is kept, so scheduled times and distance win.
SCREENING_ORDER = (
    *_CALENDAR_COLUMNS,
    "crs_dep_time",
    "dep_time",
    "crs_arr_time",
    "flight_num",
    "distance",
    "crs_elapsed_time",
    "cancelled",
    "dep_delay",
    "taxi_out",
)


def exploration_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the plot of distance against delay from the raw CSV and return its trend line."""
    output_path = resolve_output_dir(spark, out_dir, "exploration")
    return run_exploration_job(spark, inputs.get_csv_lines_path(data_dir), output_path)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five flights in load order."""
    return profile.preview(allowed_columns(spark, data_dir), KEY_COLUMN)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and each column's data type and non-null count."""
    return profile.table_profile(allowed_columns(spark, data_dir).drop(KEY_COLUMN))


def missing_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flights for each combination of null numeric columns."""
    return profile.count_missing_patterns(
        allowed_columns(spark, data_dir), ALLOWED_NUMERIC_FIELDS
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, stddev, min, max and exact quartiles of each numeric column."""
    return profile.describe(allowed_columns(spark, data_dir), ALLOWED_NUMERIC_FIELDS)


def describe_by_year_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the label, features and distance by year: nulls, means, approximate quantiles."""
    columns = (LABEL_COLUMN, "dep_delay", "taxi_out", "distance")
    quantiles = {**profile.QUARTILES, "p99": 0.99}
    return profile.describe_by(
        allowed_columns(spark, data_dir), "flight_year", columns, quantiles
    )


def category_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each categorical column's cardinality (one-hot size), per year and overall."""
    categories = _build_category_columns(
        "unique_carrier", "flight_num", "tail_num", "origin", "dest"
    )
    return profile.distinct_counts(
        allowed_columns(spark, data_dir), "flight_year", categories
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of every pair of numeric columns, for a heat map."""
    return correlation.correlation_matrix(
        allowed_columns(spark, data_dir), ALLOWED_NUMERIC_FIELDS
    )


def correlation_matrix_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a correlation matrix per carrier, to check that correlations hold across carriers."""
    flights_df = allowed_columns(spark, data_dir)
    return correlation.correlation_matrix_by_group(
        flights_df, "unique_carrier", ALLOWED_NUMERIC_FIELDS
    )


def correlation_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each candidate feature with the delay per year, to check stability over time."""
    columns = [
        name
        for name in ALLOWED_NUMERIC_FIELDS
        if name not in (LABEL_COLUMN, "flight_year")
    ]
    flights_df = allowed_columns(spark, data_dir)
    corr_df = correlation.correlations_by_group(
        flights_df, columns, LABEL_COLUMN, "flight_year"
    )
    return corr_df.withColumn(
        "weak", coalesce(F.abs("r") < correlation.WEAK_THRESHOLD, lit(True))
    )


def rank_correlation_with_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate feature's Spearman correlation with the delay, robust to outliers."""
    return correlation.rank_correlations(
        allowed_columns(spark, data_dir), CANDIDATE_FEATURES, LABEL_COLUMN
    )


def screen_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each column as constant, redundant, weakly correlated or kept as a feature."""
    flights_df = allowed_columns(spark, data_dir)
    return correlation.screen_features(
        flights_df, LABEL_COLUMN, SCREENING_ORDER, ALLOWED_STRING_FIELDS
    )


def screen_features_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the features separately for each year, to check which results hold across years."""
    flights_df = allowed_columns(spark, data_dir)
    return correlation.screen_features_by_group(
        flights_df, "flight_year", LABEL_COLUMN, SCREENING_ORDER, ALLOWED_STRING_FIELDS
    )


def category_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of delay variance (eta squared) explained by each categorical column."""
    categories = _build_category_columns(
        "unique_carrier",
        "tail_num",
        "origin",
        "dest",
        "flight_num",
        "flight_month",
        "day_of_week",
    )
    return correlation.eta_squared_by_category(
        allowed_columns(spark, data_dir), categories, LABEL_COLUMN
    )


def delay_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the delay by year, month, day, weekday and hour, to expose non-linear patterns."""
    dimensions = {name: col(name) for name in _CALENDAR_COLUMNS}
    dimensions["dep_hour"] = floor(col("crs_dep_time") / 100).cast("int")
    means_df = profile.mean_by_level(
        allowed_columns(spark, data_dir), dimensions, LABEL_COLUMN
    )
    return means_df.withColumnsRenamed({"mean": "mean_delay", "sd": "sd_delay"})


def trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the least-squares line of distance against delay."""
    return scatter.fit_trend_line(allowed_columns(spark, data_dir), X, Y)


def trend_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the trend line at 100 delay values, with its 95% bootstrap confidence band."""
    return scatter.bootstrap_trend_band(
        allowed_columns(spark, data_dir), X, Y, KEY_COLUMN
    )


def scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights in bins of 15 minutes by 100 miles, so the full dataset can be plotted."""
    flights_df = allowed_columns(spark, data_dir)
    bins_df = scatter.scatter_density(
        flights_df, X, Y, MINUTES_PER_CELL, MILES_PER_CELL
    )
    return bins_df.toDF("delay_from", "distance_from", "n")


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic uniform sample of 10,000 flights for a scatter plot."""
    flights_df = allowed_columns(spark, data_dir).select(
        KEY_COLUMN, "flight_year", "origin", X, Y
    )
    return scatter.uniform_sample(
        scatter.points(flights_df, X, Y), KEY_COLUMN, SAMPLE_SIZE
    )


def _build_category_columns(*names: str) -> dict[str, Column]:
    return {**{name: col(name) for name in names}, "route": inputs.route()}
