"""End-to-end training jobs, model comparison studies and batch scoring."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from gatecast.dictionary import KEY_COLUMN, LABEL_COLUMN
from gatecast.functions.metrics import REGRESSION_METRICS_DDL
from gatecast.jobs import forecast, study, timetable
from gatecast.jobs.arriving_files import IncrementalTrainingPipeline
from gatecast.jobs.delay import run_delay_job
from gatecast.jobs.experiment import (
    STANDARD_CONFIGS,
    ExperimentConfig,
    run_experiment,
    get_standard_config,
)
from gatecast.jobs.retrain import ModelRegistry
from gatecast.jobs.revisions import FlightStore
from gatecast.models.features import AIRPORT_FEATURES
from gatecast.models.filling import ImputedLinearLearner
from gatecast.operators.frames import create_local_df
from gatecast.plans import inputs
from gatecast.sources.tables import read_table
from gatecast.storage.models import ModelStore
from gatecast.storage.shared import resolve_output_dir, workspace


def delay_job_linear_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test metrics for a tuned linear model on departure delay and taxi time, from raw CSV."""
    return run_delay_job(spark, inputs.get_csv_lines_path(data_dir), technique=1)


def delay_job_linear_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test metrics for a tuned linear model with airport features added, from raw CSV."""
    return run_delay_job(
        spark, inputs.get_csv_lines_path(data_dir), technique=1, use_airports=True
    )


def delay_job_forest_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test metrics for a random forest on departure delay and taxi time, from raw CSV."""
    return run_delay_job(spark, inputs.get_csv_lines_path(data_dir), technique=2)


def delay_job_forest_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test metrics for a random forest with airport features added, from raw CSV."""
    return run_delay_job(
        spark, inputs.get_csv_lines_path(data_dir), technique=2, use_airports=True
    )


def delay_job_boosted_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test metrics for boosted trees on departure delay and taxi time, from raw CSV."""
    return run_delay_job(spark, inputs.get_csv_lines_path(data_dir), technique=3)


def delay_job_boosted_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test metrics for boosted trees with airport features added, from raw CSV."""
    return run_delay_job(
        spark, inputs.get_csv_lines_path(data_dir), technique=3, use_airports=True
    )


def linear_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test metrics for the tuned linear model on the flight table's two numeric features."""
    return _compute_accuracy(
        spark, data_dir, get_standard_config(1, use_airports=False)
    )


def forest_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test metrics for the random forest on the flight table's two numeric features."""
    return _compute_accuracy(
        spark, data_dir, get_standard_config(2, use_airports=False)
    )


def boosted_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test metrics for the boosted trees on the flight table's two numeric features."""
    return _compute_accuracy(
        spark, data_dir, get_standard_config(3, use_airports=False)
    )


def compare_standard_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank the three algorithms, with and without airport features, by test RMSE on one split."""
    study_runner = study.Study(
        spark, resolve_output_dir(spark, out_dir, "standard-study")
    )
    return study_runner.run(inputs.labelled(spark, data_dir), STANDARD_CONFIGS)


def compare_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank eight model configurations, including small and large forests, by test RMSE."""
    study_runner = study.Study(spark, resolve_output_dir(spark, out_dir, "model-study"))
    return study_runner.run(inputs.labelled(spark, data_dir), study.MODEL_STUDY_CONFIGS)


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the linear model across four nested feature sets, up to all allowed features."""
    labelled_df = inputs.labelled(spark, data_dir)
    return study.compare_feature_sets(
        labelled_df, study.STUDY_FEATURE_SETS, study.EXTRA_FEATURES
    )


def compare_screening_steps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Measure the accuracy cost of each feature selection step, from all allowed features to two.

    All five linear models train on the same flights, those with no missing features, and are
    ranked by test RMSE.
    """
    study_runner = study.Study(
        spark, resolve_output_dir(spark, out_dir, "screening-study")
    )
    complete_df = inputs.labelled(spark, data_dir).filter(
        study.SCREENED_CONFIG.features.complete()
    )
    return study_runner.run(complete_df, study.SCREENING_STUDY_CONFIGS)


def screened_forecast_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select from the allowed features, train and save a model, and score the test flights.

    Feature selection uses only the training set. The model includes the aircraft as a feature, and
    skips flights with a missing feature or an unseen airport or carrier.
    """
    model_store = ModelStore(spark, resolve_output_dir(spark, out_dir, "screened"))
    config = study.SCREENED_CONFIG
    with workspace(spark):
        version = model_store.save(
            config.learner.fit(inputs.load_train_set(spark, data_dir), config.features)
        )
    scored_df = model_store.load(version).transform(inputs.held_out(spark, data_dir))
    return scored_df.select(KEY_COLUMN, _label(), "prediction")


def files_to_model_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the CSV files in two batches, train a model, and score the flight on each line."""
    pipeline = IncrementalTrainingPipeline(
        spark, resolve_output_dir(spark, out_dir, "files-to-model")
    )
    csv_source = inputs.load_csv_lines(spark, data_dir)
    file_names = sorted(csv_source.file_names())
    for batch in (
        file_names[: len(file_names) // 2],
        file_names[len(file_names) // 2 :],
    ):
        pipeline.accept(csv_source.of_files(batch))
    forecasts_df = pipeline.forecasts(pipeline.train())
    return (
        pipeline.files.ids_of(csv_source.lines)
        .join(forecasts_df, KEY_COLUMN)
        .select("line_id", *forecasts_df.columns)
    )


def fill_and_forecast_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save an airport model that imputes missing features, and score every test flight."""
    model_store = ModelStore(spark, resolve_output_dir(spark, out_dir, "filled-model"))
    version = model_store.save(
        ImputedLinearLearner().fit(
            inputs.load_train_set(spark, data_dir), AIRPORT_FEATURES
        )
    )
    scored_df = model_store.load(version).transform(inputs.held_out(spark, data_dir))
    imputed_cols = (f"{name}_filled" for name in AIRPORT_FEATURES.numeric)
    imputed_count = sum(
        col(f"{name}_missing") for name in AIRPORT_FEATURES.numeric
    ).alias("n_filled")
    return scored_df.select(
        KEY_COLUMN, _label(), *imputed_cols, imputed_count, "prediction"
    )


def timetable_forecast_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a timetable-only model, and score each flight with out-of-fold encodings."""
    model_store = ModelStore(
        spark, resolve_output_dir(spark, out_dir, "timetable-model")
    )
    labelled_df = timetable.with_folds(inputs.labelled(spark, data_dir))
    with workspace(spark):
        version = model_store.save(timetable.fit_timetable_model(labelled_df))
    scored_df = model_store.load(version).transform(labelled_df)
    return scored_df.select(KEY_COLUMN, "fold", _label(), "route_effect", "prediction")


def retrain_and_promote(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train after the initial load, retrain after revisions, and return the promotion history."""
    base_dir = resolve_output_dir(spark, out_dir, "registry")
    store = FlightStore(spark, f"{base_dir}/flights")
    registry = ModelRegistry(spark, base_dir)
    if not store.table.exists():
        store.load(inputs.flights(spark, data_dir))
    registry.retrain(store)
    store.apply(read_table(spark, data_dir, "flight_revisions"))
    registry.retrain(store)
    return registry.history()


def score_departures_saved_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save the airport model on all history, then reload it to score live departures."""
    base_dir = resolve_output_dir(spark, out_dir, "forecasts")
    version = forecast.train_on_history(
        inputs.flights(spark, data_dir), f"{base_dir}/model"
    )
    model = ModelStore(spark, f"{base_dir}/model").load(version)
    departures_df = read_table(spark, data_dir, "departures")
    return forecast.write_forecasts(model, departures_df, f"{base_dir}/forecasts")


def _label() -> Column:
    return col(LABEL_COLUMN).cast("double").alias("label")


def _compute_accuracy(
    spark: SparkSession, data_dir: str, config: ExperimentConfig
) -> DataFrame:
    result = run_experiment(inputs.labelled(spark, data_dir), config)
    return create_local_df(spark, [result.metrics], REGRESSION_METRICS_DDL)
