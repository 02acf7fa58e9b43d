"""Model evaluation reports: forecast accuracy, error analysis and feature drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gatecast.dictionary import KEY_COLUMN, LABEL_COLUMN
from gatecast.models.baselines import compare_with_baselines
from gatecast.models.features import AIRPORT_FEATURES, NUMERIC_FEATURES
from gatecast.models.linear import LinearLearner, LinearFitter
from gatecast.operators import evaluation, profile
from gatecast.operators.frames import all_not_null, create_local_df
from gatecast.operators.split import is_train_row
from gatecast.plans import inputs
from gatecast.sources.tables import read_table

BAND_MINUTES = 15
LATE_MINUTES = 15
WORST_PER_ORIGIN = 10
ERROR_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
DRIFT_FEATURES = ("dep_delay", "taxi_out", "distance", "crs_elapsed_time")


def score_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard model's prediction and the actual delay for each test flight."""
    return inputs.score_ridge_holdout(spark, data_dir).select(
        KEY_COLUMN, "label", "prediction"
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baseline that predicts arrival delay = departure delay, per year and overall."""
    baseline_cols = {"label": col(LABEL_COLUMN), "prediction": col("dep_delay")}
    scored_df = (
        inputs.flights(spark, data_dir)
        .withColumns(baseline_cols)
        .filter(all_not_null(baseline_cols))
    )
    return evaluation.metrics_by_period(scored_df, "flight_year")


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the standard model's test error with three rule-based baselines."""
    train_df = inputs.load_train_set(spark, data_dir)
    test_df = inputs.held_out(spark, data_dir)
    return compare_with_baselines(train_df, test_df)


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard model's test error and bias by carrier, origin, area, year and overall."""
    scored_df = inputs.score_ridge_holdout(spark, data_dir)
    totals_df = evaluation.aggregate_errors(
        scored_df, ["unique_carrier", "origin", "flight_year"]
    )
    airports_df = read_table(spark, data_dir, "airports")
    areas_df = airports_df.select(col("airport_code").alias("origin"), "area")
    dimensions = {
        "carrier": col("unique_carrier"),
        "origin": col("origin"),
        "area": col("area"),
        "year": col("flight_year"),
        "all": lit("all"),
    }
    return evaluation.error_by_segment(
        totals_df.join(areas_df, "origin", "left"), dimensions
    )


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean predicted and mean actual delay in each 15-minute prediction bin."""
    return evaluation.calibration_curve(
        inputs.score_ridge_holdout(spark, data_dir), BAND_MINUTES
    )


def late_flight_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision, recall and false alarm rate per threshold for delays of 15+ minutes."""
    return evaluation.precision_recall_curve(
        inputs.score_ridge_holdout(spark, data_dir), LATE_MINUTES
    )


def worst_forecasts_per_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten test flights per origin with the standard model's largest absolute errors."""
    scored_df = inputs.score_ridge_holdout(spark, data_dir)
    top_errors_df = evaluation.top_errors_by_group(
        scored_df, "origin", KEY_COLUMN, WORST_PER_ORIGIN
    )
    return top_errors_df.select(
        KEY_COLUMN, "origin", "error_rank", "label", "prediction"
    )


def forecast_interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's 90% interval of training residuals and its coverage on the test set."""
    labelled_df = inputs.labelled(spark, data_dir).filter(
        all_not_null(["unique_carrier"])
    )
    scored_df = evaluation.score(
        inputs.fit_ridge_model(spark, data_dir), labelled_df, LABEL_COLUMN
    )
    return evaluation.interval_coverage(scored_df, "unique_carrier", is_train_row())


def error_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p50, p90 and p99 of the absolute test error per origin."""
    scored_df = inputs.score_ridge_holdout(spark, data_dir)
    return evaluation.error_quantiles(scored_df, "origin", ERROR_QUANTILES)


def airport_gain_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test RMSE without and with airport features, and a 95% bootstrap CI for the gain."""
    fitter = LinearFitter(
        inputs.load_train_set(spark, data_dir).filter(AIRPORT_FEATURES.complete()),
        AIRPORT_FEATURES,
    )
    models = {
        "numeric": fitter.fit(LinearLearner(), features=NUMERIC_FEATURES),
        "airports": fitter.fit(LinearLearner()),
    }
    scored_df = evaluation.score_models(
        models, inputs.held_out(spark, data_dir), LABEL_COLUMN
    )
    rmse_comparison = evaluation.bootstrap_rmse_difference(
        scored_df, "numeric", "airports", KEY_COLUMN
    )
    schema = "n bigint, rmse_numeric double, rmse_airports double, gain_low double, gain_high double"
    return create_local_df(spark, [rmse_comparison], schema)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each numeric feature between the labelled history and the live feed."""
    live_df = (
        read_table(spark, data_dir, "departures")
        .select(KEY_COLUMN, *DRIFT_FEATURES)
        .distinct()
    )
    return profile.compute_feature_drift(
        inputs.labelled(spark, data_dir), live_df, DRIFT_FEATURES
    )
