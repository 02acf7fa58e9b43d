"""Fitted trees are not unique, so check test-set accuracy and invariance to irrelevant inputs."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, lit

from gatecast.dictionary import FORBIDDEN_FIELDS
from gatecast.jobs.experiment import fit_mllib_pipeline
from gatecast.models.features import (
    AIRPORT_FEATURES,
    ALL_NUMERIC_FEATURES,
    NUMERIC_FEATURES,
)
from gatecast.models.trees import (
    GradientBoostingLearner,
    RandomForestLearner,
    compute_boosting_curve,
    get_tree_ensemble,
    compute_feature_importances,
)
from gatecast.operators.split import assign_buckets, is_fit_row, is_train_row
from gatecast.plans import experiments, inputs, trees
from gatecast.storage.models import ModelStore
from tests import brute_force


@pytest.fixture(scope="module")
def flights(data_dir):
    return brute_force.read_labelled_flights(data_dir)


def collect_predictions(model, df) -> dict[int, float]:
    return dict(model.transform(df).select("flight_id", "prediction").collect())


@pytest.mark.parametrize(
    ("report", "features"),
    [
        (trees.forest_predictions, AIRPORT_FEATURES),
        (trees.boosted_predictions, NUMERIC_FEATURES),
    ],
    ids=["forest", "boosted"],
)
def test_predictions_cover_test_set_and_beat_mean_baseline(
    spark, data_dir, flights, report, features
):
    actual = report(spark, data_dir).toPandas()
    codes = brute_force.get_known_codes(flights[flights.outer < 70], features)
    expected = brute_force.filter_scorable(
        flights[flights.outer >= 70], features, codes
    )
    assert sorted(actual.flight_id) == sorted(expected.flight_id)
    scored = expected.merge(actual, on="flight_id")
    assert (scored.label == scored.arr_delay).all()
    assert scored.groupby(list(features.columns)).prediction.nunique().max() == 1
    mae = (scored.prediction - scored.label).abs().mean()
    assert mae < 0.75 * brute_force.mean_baseline_mae(flights, features, scored.label)


@pytest.mark.parametrize(
    ("report", "learner"),
    [
        (experiments.forest_accuracy, RandomForestLearner()),
        (experiments.boosted_accuracy, GradientBoostingLearner()),
    ],
    ids=["forest", "boosted"],
)
def test_reported_accuracy_matches_seeded_model(spark, awkward_dir, report, learner):
    model = learner.fit(
        inputs.load_train_set(spark, awkward_dir).repartition(3), NUMERIC_FEATURES
    )
    scored_df = model.transform(inputs.held_out(spark, awkward_dir)).select(
        "arr_delay", "prediction"
    )
    expected = brute_force.accuracy(*np.transpose(scored_df.collect()))
    actual = report(spark, awkward_dir).first()
    assert tuple(actual) == pytest.approx(expected, rel=1e-3) and actual.r2 > 0.8


def test_boosting_on_aggregated_rows_matches_mllib_on_raw_rows(spark, awkward_dir):
    df = inputs.labelled(spark, awkward_dir).where(NUMERIC_FEATURES.complete())
    df = df.withColumn("dep_delay", floor(col("dep_delay") / 20))
    train_df = df.where(is_train_row())
    learner = GradientBoostingLearner(trees=4, max_depth=3, max_bins=64)
    model = learner.fit(train_df, NUMERIC_FEATURES)
    mllib_model = fit_mllib_pipeline(train_df, NUMERIC_FEATURES, learner)
    assert collect_predictions(model, train_df) == pytest.approx(
        collect_predictions(mllib_model, train_df), abs=1e-8
    )


def test_forest_is_as_accurate_as_mllib_pipeline(spark, data_dir):
    train_df = inputs.load_train_set(spark, data_dir)
    test_df = inputs.held_out(spark, data_dir).where(NUMERIC_FEATURES.complete())
    learner = RandomForestLearner(trees=30)
    forest_mae, mllib_mae = (
        model.transform(test_df)
        .agg(avg(F.abs(col("prediction") - col("arr_delay"))))
        .first()[0]
        for model in (
            learner.fit(train_df, NUMERIC_FEATURES),
            fit_mllib_pipeline(train_df, NUMERIC_FEATURES, learner),
        )
    )
    assert forest_mae < 1.05 * mllib_mae


def test_forest_depends_only_on_training_data_and_round_trips_through_store(
    spark, awkward_dir, tmp_path
):
    df = inputs.labelled(spark, awkward_dir)
    learner = RandomForestLearner(trees=3, max_depth=4)
    model = learner.fit(df.where(is_train_row()), AIRPORT_FEATURES)
    assert get_tree_ensemble(model).getNumTrees == 3
    assert max(tree.depth for tree in get_tree_ensemble(model).trees) == 4

    perturbed_df = df.repartition(5).withColumns(
        {name: lit(7) for name in FORBIDDEN_FIELDS}
    )
    store = ModelStore(spark, str(tmp_path))
    store.save(learner.fit(perturbed_df.where(is_train_row()), AIRPORT_FEATURES))
    predictions = collect_predictions(model, df)
    assert collect_predictions(store.load(), df) == pytest.approx(predictions, abs=1e-9)
    min_label, max_label = (
        df.where(is_train_row()).agg(F.min("arr_delay"), F.max("arr_delay")).first()
    )
    assert (
        min_label <= min(predictions.values()) <= max(predictions.values()) <= max_label
    )


def test_boosted_trees_round_trip_through_store(spark, awkward_dir, tmp_path):
    df = inputs.labelled(spark, awkward_dir)
    store = ModelStore(spark, str(tmp_path))
    model = GradientBoostingLearner(trees=2).fit(
        df.where(is_train_row()), NUMERIC_FEATURES
    )
    assert collect_predictions(
        store.load(store.save(model)), df
    ) == collect_predictions(model, df)


def test_boosting_curve_matches_directly_computed_rmse(spark, awkward_dir):
    train_df = inputs.load_train_set(spark, awkward_dir).where(
        NUMERIC_FEATURES.complete()
    )
    curve = compute_boosting_curve(
        train_df, NUMERIC_FEATURES, GradientBoostingLearner(trees=4)
    )
    for num_trees in (1, 4):
        model = GradientBoostingLearner(trees=num_trees).fit(
            train_df.where(is_fit_row()), NUMERIC_FEATURES
        )
        for split_filter, metrics in zip(
            (is_fit_row(), ~is_fit_row()), curve[num_trees - 1], strict=True
        ):
            scored = (
                model.transform(train_df.where(split_filter))
                .select("prediction", "arr_delay")
                .toPandas()
            )
            rmse = np.sqrt(((scored.prediction - scored.arr_delay) ** 2).mean())
            assert metrics == pytest.approx((len(scored), rmse), rel=1e-9)


def test_training_error_never_increases_across_boosting_rounds(spark, awkward_dir):
    curve = trees.boosting_round_curve(spark, awkward_dir).toPandas()
    assert list(curve.round_no) == list(range(1, 31))
    assert (curve.fit_rmse.diff().dropna() <= 0).all()
    assert list(curve.index[curve.is_best]) == [curve.valid_rmse.idxmin()]


def test_grid_search_evaluates_only_best_config_on_test_set(spark, data_dir, flights):
    grid = trees.boosted_grid_search(spark, data_dir).toPandas()
    complete_rows = brute_force.complete(flights, NUMERIC_FEATURES)
    assert len(grid[["max_depth", "max_bins"]].drop_duplicates()) == 6
    assert set(grid.n_valid) == {
        ((complete_rows.outer < 70) & (complete_rows.inner >= 70)).sum()
    }
    assert list(grid.index[grid.is_best]) == [grid.valid_rmse.idxmin()]
    assert list(grid.test_mae.notna()) == list(grid.is_best)
    labels = complete_rows.arr_delay[complete_rows.outer >= 70]
    assert grid.test_mae.max() < 0.75 * brute_force.mean_baseline_mae(
        flights, NUMERIC_FEATURES, labels
    )


def test_departure_delay_has_highest_feature_importance(spark, data_dir, flights):
    ranked = (
        trees.forest_feature_importance(spark, data_dir)
        .orderBy("importance_rank")
        .toPandas()
    )
    assert ranked.feature[0] == "dep_delay"
    assert sorted(ranked.feature) == sorted(ALL_NUMERIC_FEATURES.numeric)
    assert ranked.importance.is_monotonic_decreasing
    assert ranked.importance.sum() == pytest.approx(1)
    complete_rows = brute_force.complete(
        flights[flights.outer < 70], ALL_NUMERIC_FEATURES
    )
    assert set(ranked.n_train) == {len(complete_rows)}


def test_constant_feature_has_zero_importance(spark, awkward_dir):
    train_df = inputs.load_train_set(spark, awkward_dir).withColumn("taxi_out", lit(9))
    _, importances = compute_feature_importances(
        train_df, NUMERIC_FEATURES, RandomForestLearner(trees=3, max_depth=3)
    )
    assert importances == {"dep_delay": 1.0, "taxi_out": 0.0}


@pytest.mark.parametrize(
    "learner",
    [RandomForestLearner(trees=2), GradientBoostingLearner(trees=2)],
    ids=["forest", "boosted"],
)
def test_single_flight_produces_constant_model(spark, learner):
    ddl = "flight_id long, arr_delay int, dep_delay int, taxi_out int, origin string, dest string"
    df = assign_buckets(spark.createDataFrame([(1, 8, 2, 3, "", "A")], ddl))
    model = learner.fit(df, AIRPORT_FEATURES)
    assert collect_predictions(model, df) == {1: 8.0}
    assert len(get_tree_ensemble(model).trees) == 2


def test_forest_on_two_flights_predicts_within_label_range(spark):
    ddl = "flight_id long, arr_delay int, dep_delay int, taxi_out int"
    df = assign_buckets(
        spark.createDataFrame([(1, 100, 90, 10), (2, 101, 95, 12)], ddl)
    )
    predictions = collect_predictions(
        RandomForestLearner(trees=50).fit(df, NUMERIC_FEATURES), df
    )
    assert 100 <= predictions[1] <= predictions[2] <= 101


def test_reports_handle_empty_input(spark, empty_dir):
    assert trees.forest_predictions(spark, empty_dir).isEmpty()
    assert trees.boosted_predictions(spark, empty_dir).isEmpty()
    curve = trees.boosting_round_curve(spark, empty_dir).collect()
    assert [row[1:] for row in curve] == [(0, 0, None, None, False)] * 30
    grid = trees.boosted_grid_search(spark, empty_dir).collect()
    assert [row[2:] for row in grid] == [(0, None, False, None)] * 6
    importances = trees.forest_feature_importance(spark, empty_dir).collect()
    assert {row[1:3] for row in importances} == {(0, 0)}
