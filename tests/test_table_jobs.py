"""Tests for jobs that persist state between runs: flight store, studies, models and forecasts."""

import math
import random
from datetime import timedelta
from unittest.mock import patch

from pyspark.sql.functions import col, desc, lit, when

from gatecast.jobs import study
from gatecast.jobs.experiment import ExperimentConfig
from gatecast.jobs.forecast import forecast_delays
from gatecast.jobs.retrain import ModelRegistry
from gatecast.jobs.revisions import FlightStore
from gatecast.models import trees
from gatecast.models.features import AIRPORT_FEATURES, NUMERIC_FEATURES
from gatecast.models.linear import LinearLearner
from gatecast.models.trees import RandomForestLearner
from gatecast.plans import experiments, inputs, loading_sql
from gatecast.sources.tables import read_table
from tests import brute_force, made_up
from tests.compare import assert_tables_equal, assert_rows_equal, query
from tests.stops import stop_before_commit

WEAK_CONFIG = ExperimentConfig("weak", LinearLearner(strength=100.0), NUMERIC_FEATURES)
GOOD_CONFIG = ExperimentConfig("good", LinearLearner(), NUMERIC_FEATURES)
FOREST_CONFIG = ExperimentConfig(
    "trees", RandomForestLearner(trees=2, max_depth=2), AIRPORT_FEATURES
)


def make_revision_df(spark, revision_id: int, hour: int, flight_id: int = 1, **fields):
    revised_ts = made_up.START + timedelta(hours=hour)
    row = {"revision_id": revision_id, "flight_id": flight_id, "revised_ts": revised_ts}
    row |= {"withdrawn": not fields, **fields}
    return spark.createDataFrame(made_up.to_arrow_table("flight_revisions", [row]))


def get_trained_config_names(spy) -> list[str]:
    return sorted(config.name for call in spy.call_args_list for config in call.args[1])


def test_applying_revisions_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    rows = made_up.generate_edge_case_tables()["flight_revisions"]
    random.Random(0).shuffle(rows)
    first_batch, second_batch, third_batch = (
        spark.createDataFrame(made_up.to_arrow_table("flight_revisions", rows[i::3]))
        for i in range(3)
    )
    store = FlightStore(spark, str(tmp_path))
    store.apply(first_batch)
    store.load(inputs.flights(spark, awkward_dir))
    snapshot = store.read().toArrow()
    with stop_before_commit():
        store.apply(second_batch)
    assert_tables_equal(store.read(), snapshot)
    store.apply(third_batch)
    store.table.compact()
    store.apply(second_batch)

    version = store.version()
    store.apply(first_batch.union(third_batch))
    assert_tables_equal(store.read(), query(awkward_dir, loading_sql.REVISED_FLIGHTS))
    store.table.compact()
    assert store.version() == version
    assert_tables_equal(store.read(), query(awkward_dir, loading_sql.REVISED_FLIGHTS))


def test_only_newer_revision_restores_withdrawn_flight(spark, tmp_path):
    store = FlightStore(spark, str(tmp_path))
    store.apply(make_revision_df(spark, 5, hour=2))
    store.table.compact()
    store.apply(make_revision_df(spark, 9, hour=1, arr_delay=1))
    store.apply(make_revision_df(spark, 4, hour=2, arr_delay=2))
    assert store.read().isEmpty()
    store.apply(make_revision_df(spark, 6, hour=2, arr_delay=3))
    assert store.read().select("revision_id", "arr_delay", "origin").collect() == [
        (6, 3, None)
    ]


def test_model_study_ranks_eight_configurations(spark, data_dir):
    results = (
        experiments.compare_models(spark, data_dir)
        .toPandas()
        .sort_values(["rmse", "config"])
    )
    assert list(results.rmse_rank) == list(range(1, 9))
    flights = brute_force.read_labelled_flights(data_dir)
    train = flights[flights.outer < 70]
    test = flights[flights.outer >= 70]
    for config in study.MODEL_STUDY_CONFIGS:
        (row,) = results[results.config == config.name].itertuples()
        codes = brute_force.get_known_codes(train, config.features)
        labels = brute_force.filter_scorable(test, config.features, codes).arr_delay
        assert row.n == len(labels)
        assert row.mae < 0.85 * brute_force.mean_baseline_mae(
            flights, NUMERIC_FEATURES, labels
        )


def test_resumed_study_trains_only_unfinished_configs(spark, awkward_dir, tmp_path):
    labelled_df = inputs.labelled(spark, awkward_dir)
    model_study = study.Study(spark, str(tmp_path))
    model_study.run(labelled_df, [WEAK_CONFIG])
    with stop_before_commit():
        model_study.run(labelled_df, [WEAK_CONFIG, GOOD_CONFIG])
    with patch.object(study, "train", wraps=study.train) as spy:
        ranked = model_study.run(labelled_df, [WEAK_CONFIG, GOOD_CONFIG]).collect()
        assert [(row.config, row.rmse_rank) for row in ranked] == [
            ("good", 1),
            ("weak", 2),
        ]
        assert (
            model_study.run(labelled_df, [WEAK_CONFIG, GOOD_CONFIG]).collect() == ranked
        )
        assert get_trained_config_names(spy) == ["good"]
        retrained = model_study.run(
            labelled_df,
            [ExperimentConfig("weak", LinearLearner(strength=50.0), NUMERIC_FEATURES)],
        ).collect()
        assert len(retrained) == 1 and retrained[0].rmse < ranked[1].rmse


def test_study_retrains_on_changed_data_but_not_on_repartitioning(
    spark, awkward_dir, tmp_path
):
    labelled_df = inputs.labelled(spark, awkward_dir)
    model_study = study.Study(spark, str(tmp_path))
    (subset_result,) = model_study.run(
        labelled_df.where("flight_id % 2 = 0"), [GOOD_CONFIG]
    ).collect()
    (full_result,) = model_study.run(labelled_df, [GOOD_CONFIG]).collect()
    assert full_result.n > 1.5 * subset_result.n
    with patch.object(study, "train", wraps=study.train) as spy:
        assert model_study.run(labelled_df.repartition(3), [GOOD_CONFIG]).collect() == [
            full_result
        ]
        assert get_trained_config_names(spy) == []


def test_standard_models_share_split_and_training_sets(spark, awkward_dir):
    with patch.object(trees, "TrainingSet", wraps=trees.TrainingSet) as spy:
        results = (
            experiments.compare_standard_models(spark, awkward_dir)
            .orderBy("rmse")
            .collect()
        )
    assert sorted(len(call.args[1].columns) for call in spy.call_args_list) == [2, 2, 4]
    assert [row.rmse_rank for row in results] == [1, 2, 3, 4, 5, 6]
    assert len({(row.config.partition("_")[2], row.n) for row in results}) == 2
    assert results[0].config == "linear_airports" and results[-1].r2 > 0.7


def test_only_a_better_model_is_promoted(spark, awkward_dir, tmp_path):
    store = FlightStore(spark, f"{tmp_path}/store")
    registry = ModelRegistry(spark, f"{tmp_path}/models")
    store.load(inputs.flights(spark, awkward_dir))

    def get_serving_entry() -> tuple:
        latest = registry.history().where("serving").orderBy(desc("cycle")).first()
        return latest.cycle, latest.model_cycle, latest.config, latest.promoted

    assert registry.retrain(store, [WEAK_CONFIG])
    assert not registry.retrain(store, [WEAK_CONFIG])
    assert get_serving_entry() == (1, 1, "weak", True)
    weak_terms = registry.serving_model().terms()

    store.apply(make_revision_df(spark, 1, hour=1))
    with stop_before_commit("decisions"):
        registry.retrain(store, [GOOD_CONFIG, FOREST_CONFIG])
    assert registry.serving_model().terms() == weak_terms
    with patch.object(study, "train", wraps=study.train) as spy:
        assert registry.retrain(store, [GOOD_CONFIG, FOREST_CONFIG])
        assert get_trained_config_names(spy) == []
    assert get_serving_entry() == (2, 2, "good", True)
    coverage = dict(
        registry.history().where("cycle = 2").select("config", "coverage").collect()
    )
    assert coverage["trees"] < coverage["good"] == 1
    good_terms = registry.serving_model().terms()

    store.apply(make_revision_df(spark, 2, hour=2, flight_id=2))
    registry.retrain(store, [WEAK_CONFIG])
    assert get_serving_entry() == (3, 2, "good", False)
    assert registry.serving_model().terms() == good_terms != weak_terms
    store.table.compact()
    assert not registry.retrain(store, [WEAK_CONFIG])


def test_model_is_penalized_for_unscored_flights(spark, awkward_dir, tmp_path):
    store = FlightStore(spark, f"{tmp_path}/store")
    registry = ModelRegistry(spark, f"{tmp_path}/models")
    flights_df = inputs.flights(spark, awkward_dir)
    store.load(
        flights_df.withColumn("dest", when(col("flight_id") % 3 > 0, col("dest")))
    )
    registry.retrain(
        store,
        [ExperimentConfig("airports", LinearLearner(), AIRPORT_FEATURES), GOOD_CONFIG],
    )
    airports_result, good_result = registry.history().orderBy("config").collect()
    assert (
        good_result.serving
        and airports_result.coverage < 0.7
        and good_result.coverage == 1
    )

    rows = brute_force.complete(
        brute_force.read_labelled_flights(awkward_dir), NUMERIC_FEATURES
    )
    reference_model = brute_force.fit(rows[rows.outer < 70], NUMERIC_FEATURES)
    holdout = rows[rows.outer >= 70]
    splits = holdout[holdout.inner < 50], holdout[holdout.inner >= 50]
    assert_rows_equal(
        [(good_result.validation_rmse, good_result.rmse)],
        [tuple(map(reference_model.rmse, splits))],
    )


def test_model_with_no_predictions_does_not_block_other_candidates(
    spark, awkward_dir, tmp_path
):
    store = FlightStore(spark, f"{tmp_path}/store")
    registry = ModelRegistry(spark, f"{tmp_path}/models")
    store.load(
        inputs.flights(spark, awkward_dir).withColumn(
            "origin", lit(None).cast("string")
        )
    )
    assert not registry.retrain(store, [FOREST_CONFIG])
    assert registry.history().isEmpty()
    assert registry.retrain(store, [FOREST_CONFIG, GOOD_CONFIG])
    assert registry.history().select("config", "serving").collect() == [("good", True)]


def test_retraining_report_serves_the_best_model_of_each_cycle(spark, awkward_dir):
    history = experiments.retrain_and_promote(spark, awkward_dir).toPandas()
    assert history.groupby("cycle").size().to_dict() == {1: 6, 2: 7}
    for _, cycle in history.groupby("cycle"):
        assert list(cycle.validation_rmse[cycle.serving]) == [
            cycle.validation_rmse.min()
        ]


def test_forecasts_include_each_departure_exactly_once(spark, awkward_dir, tmp_path):
    reference_model = brute_force.fit(
        brute_force.read_labelled_flights(awkward_dir), AIRPORT_FEATURES
    )
    departures = brute_force.read(awkward_dir, "departures").drop_duplicates(
        "flight_id"
    )
    scorable = brute_force.filter_scorable(
        departures.assign(arr_delay=0), AIRPORT_FEATURES, reference_model.codes
    )
    predictions = zip(
        scorable.flight_id, reference_model.predict(scorable).tolist(), strict=True
    )
    expected = [
        (flight_id, "scored", prediction) for flight_id, prediction in predictions
    ]
    for row in departures.drop(scorable.index).itertuples():
        has_missing_feature = math.isnan(row.dep_delay + row.taxi_out)
        status = "missing_feature" if has_missing_feature else "unknown_airport"
        expected.append((row.flight_id, status, None))
    assert len({status for _, status, _ in expected}) == 3
    for _ in range(2):
        actual_df = experiments.score_departures_saved_model(
            spark, awkward_dir, str(tmp_path)
        )
        assert_rows_equal(actual_df.collect(), expected)

    model = FOREST_CONFIG.learner.fit(
        inputs.labelled(spark, awkward_dir), AIRPORT_FEATURES
    )
    statuses_df = forecast_delays(
        model, read_table(spark, awkward_dir, "departures")
    ).drop("prediction")
    assert_rows_equal(statuses_df.collect(), [row[:2] for row in expected])
