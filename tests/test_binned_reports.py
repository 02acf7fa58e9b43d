"""End-to-end report tests for the binned trees used on large tables, which must not call MLlib's fit."""

from unittest.mock import patch

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor

from gatecast.models import trees
from gatecast.models.features import AIRPORT_FEATURES
from gatecast.plans import experiments
from gatecast.plans.trees import forest_predictions
from tests import brute_force


@pytest.fixture(autouse=True)
def every_table_is_large():
    with (
        patch.object(trees, "_MAX_DENSE_ROWS", 0),
        patch.object(RandomForestRegressor, "fit", side_effect=AssertionError),
        patch.object(GBTRegressor, "fit", side_effect=AssertionError),
    ):
        yield


def get_scorable_test_rows(flights):
    known_codes = brute_force.get_known_codes(
        flights[flights.outer < 70], AIRPORT_FEATURES
    )
    return brute_force.filter_scorable(
        flights[flights.outer >= 70], AIRPORT_FEATURES, known_codes
    )


def test_standard_models_are_ranked_on_all_test_rows(spark, data_dir):
    ranking = (
        experiments.compare_standard_models(spark, data_dir)
        .orderBy("rmse_rank")
        .toPandas()
    )
    flights = brute_force.read_labelled_flights(data_dir)
    test_rows = get_scorable_test_rows(flights)
    assert (
        list(ranking.rmse_rank) == [1, 2, 3, 4, 5, 6]
        and ranking.rmse.is_monotonic_increasing
    )
    assert set(ranking.n[ranking.config.str.endswith("airports")]) == {len(test_rows)}
    assert ranking.mae.max() < 0.75 * brute_force.mean_baseline_mae(
        flights, AIRPORT_FEATURES, test_rows.arr_delay
    )


def test_saved_forest_predicts_every_test_row(spark, awkward_dir):
    predictions = forest_predictions(spark, awkward_dir).toPandas()
    flights = brute_force.read_labelled_flights(awkward_dir)
    test_rows = get_scorable_test_rows(flights)
    train_labels = flights.arr_delay[flights.outer < 70]
    assert sorted(predictions.flight_id) == sorted(test_rows.flight_id)
    assert predictions.prediction.between(train_labels.min(), train_labels.max()).all()
    scored = test_rows.merge(predictions, on="flight_id")
    assert (
        scored.groupby(list(AIRPORT_FEATURES.columns)).prediction.nunique().max() == 1
    )
    mae = (scored.prediction - scored.label).abs().mean()
    assert mae < 0.75 * brute_force.mean_baseline_mae(
        flights, AIRPORT_FEATURES, scored.label
    )


def test_saved_forest_assembles_vectors_only_for_test_rows(spark, awkward_dir):
    original_transform = VectorAssembler.transform
    with patch.object(
        VectorAssembler, "transform", autospec=True, side_effect=original_transform
    ) as mock_transform:
        predictions_df = forest_predictions(spark, awkward_dir)
    assembled_count = sum(
        call.args[1].count() for call in mock_transform.call_args_list
    )
    test_count = (brute_force.read_labelled_flights(awkward_dir).outer >= 70).sum()
    assert 0 < predictions_df.count() <= assembled_count <= test_count
