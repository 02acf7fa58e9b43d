"""Run the streaming jobs over all available input and return their output tables.

A later call with the same ``out_dir`` resumes from the checkpoint and processes only new files.
If ``every`` is set to a trigger interval, the job keeps updating its table until it is stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from gatecast.dictionary import ALLOWED_STRING_FIELDS, LABEL_COLUMN
from gatecast.plans import inputs
from gatecast.plans.exploration import SCREENING_ORDER
from gatecast.sources.csv import CsvLines
from gatecast.sources.tables import read_feed
from gatecast.storage.shared import resolve_output_dir
from gatecast.streaming.correlation import RunningCorrelations
from gatecast.streaming.ingest import CsvToModelTable
from gatecast.streaming.labels import OverdueLabels, TrainingTable
from gatecast.streaming.monitoring import DailyAccuracy, FeatureWindows, UnknownAirports
from gatecast.streaming.online import OnlineRidgeRegression
from gatecast.streaming.scoring import ScoreDepartures, load_or_fit_model


def stream_csv_to_model_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally ingest raw CSV into the model table, processing each file exactly once."""
    job = CsvToModelTable(
        spark, resolve_output_dir(spark, out_dir, "live-model-table"), every
    )
    job.start(
        CsvLines.watch(spark, inputs.get_csv_lines_path(data_dir))
    ).awaitTermination()
    return job.read()


def stream_score_departures(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score each flight once at take-off, using a linear model trained on historical data."""
    job = ScoreDepartures(
        spark, resolve_output_dir(spark, out_dir, "live-forecasts"), every
    )
    model = load_or_fit_model(inputs.flights(spark, data_dir), job.path)
    job.start(read_feed(spark, data_dir, "departures"), model).awaitTermination()
    return job.read()


def stream_training_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Join streaming departures to their latest reported arrival delay."""
    job = TrainingTable(
        spark, resolve_output_dir(spark, out_dir, "live-training-table"), every
    )
    job.start(*_read_flight_feeds(spark, data_dir)).awaitTermination()
    return job.read()


def stream_daily_accuracy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track the live model's error per departure date as labels arrive and are corrected."""
    job = DailyAccuracy(
        spark, resolve_output_dir(spark, out_dir, "daily-accuracy"), every
    )
    model = load_or_fit_model(inputs.flights(spark, data_dir), job.path)
    job.start(*_read_flight_feeds(spark, data_dir), model).awaitTermination()
    return job.read()


def stream_overdue_labels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Return flights whose label arrived more than a day after take-off or is still missing."""
    job = OverdueLabels(
        spark, resolve_output_dir(spark, out_dir, "overdue-labels"), every
    )
    job.start(*_read_flight_feeds(spark, data_dir)).awaitTermination()
    return job.read()


def stream_feature_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate departures, null features and feature means by origin and 3-hour sliding window."""
    job = FeatureWindows(
        spark, resolve_output_dir(spark, out_dir, "feature-windows"), every
    )
    job.start(read_feed(spark, data_dir, "departures")).awaitTermination()
    return job.read()


def stream_unknown_airports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Detect streamed airport codes unseen in the historical data, as a signal to retrain."""
    job = UnknownAirports(
        spark, resolve_output_dir(spark, out_dir, "unknown-airports"), every
    )
    departures_df = read_feed(spark, data_dir, "departures")
    job.start(departures_df, inputs.flights(spark, data_dir)).awaitTermination()
    return job.read()


def stream_online_fit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each carrier's linear model as flight records arrive."""
    job = OnlineRidgeRegression(
        spark, resolve_output_dir(spark, out_dir, "online-fit"), every
    )
    job.start(read_feed(spark, data_dir, "flights")).awaitTermination()
    return job.read()


def stream_correlation_matrix(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the Pearson correlation matrix of the numeric columns as flight records arrive."""
    return _run_correlations_job(spark, data_dir, out_dir, every).matrix()


def stream_screen_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each column's feature screening result as flight records arrive."""
    return _run_correlations_job(spark, data_dir, out_dir, every).verdicts()


def _run_correlations_job(
    spark: SparkSession, data_dir: str, out_dir: str | None, every: str | None
) -> RunningCorrelations:
    job = RunningCorrelations(
        spark, resolve_output_dir(spark, out_dir, "correlations"), every
    )
    flights_df = read_feed(spark, data_dir, "flights")
    job.start(
        flights_df, LABEL_COLUMN, SCREENING_ORDER, ALLOWED_STRING_FIELDS
    ).awaitTermination()
    return job


def _read_flight_feeds(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_feed(spark, data_dir, "departures"), read_feed(
        spark, data_dir, "arrivals"
    )
