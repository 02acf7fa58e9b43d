"""Test numerical stability on large offsets and outliers, where raw sums of squares lose precision."""

import pytest

from gatecast.models.features import NUMERIC_FEATURES
from gatecast.models.linear import LinearLearner, LinearFitter
from gatecast.plans import exploration, inputs, linear, live
from tests import brute_force, made_up

OFFSET, LARGEST = 2_000_000_000, 2**31 - 1


@pytest.fixture(scope="module")
def offset_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("offset")
    flights = made_up.flights(600, gaps=0)
    shifted = [
        f | {"flight_num": OFFSET + f["taxi_out"] + f["arr_delay"] // 9}
        for f in flights
    ]
    made_up.write_tables(folder, {"flights": shifted})
    return str(folder)


@pytest.fixture(scope="module")
def outlier_dir(tmp_path_factory) -> str:
    """Write flights with a single origin and carrier, and one outlier each in train and test."""
    folder = tmp_path_factory.mktemp("outlier")
    overrides = {"origin": "HUB", "unique_carrier": "C"}
    flights = [flight | overrides for flight in made_up.flights(600, gaps=0)]
    train_mask = list(
        brute_force.hash_buckets(12345, [flight["flight_id"] for flight in flights])
        < 70
    )
    for is_train in (True, False):
        flights[train_mask.index(is_train)] |= {
            "arr_delay": LARGEST,
            "dep_delay": LARGEST,
        }
    made_up.write_tables(folder, {"flights": flights})
    return str(folder)


def rmse(model, flights) -> float:
    linear_term = (
        model.dep_delay_slope * flights.dep_delay
        + model.taxi_out_slope * flights.taxi_out
    )
    return ((linear_term - flights.arr_delay + model.intercept) ** 2).mean() ** 0.5


def test_summary_statistics_are_accurate_with_large_offset(spark, offset_dir):
    flights = brute_force.read(offset_dir, "flights")
    unshifted = flights.flight_num - OFFSET
    predicate = "column_name = 'flight_num'"
    r = unshifted.corr(flights.arr_delay)
    summary = exploration.describe_numeric(spark, offset_dir).filter(predicate).first()
    assert summary.sd == pytest.approx(unshifted.std(), rel=1e-9)
    screened = exploration.screen_features(spark, offset_dir).filter(predicate).first()
    assert (screened.verdict, screened.label_r) == ("kept", pytest.approx(r, abs=1e-9))
    by_year = (
        exploration.correlation_by_year(spark, offset_dir).filter(predicate).first()
    )
    assert by_year.overall_r == pytest.approx(r, abs=1e-6)


def test_rmse_with_outliers_matches_row_level_calculation(spark, outlier_dir):
    flights = brute_force.read_labelled_flights(outlier_dir)
    (online_model,) = live.stream_online_fit(spark, outlier_dir).collect()
    assert online_model.rmse == pytest.approx(rmse(online_model, flights), rel=1e-7)
    (origin_model,) = linear.per_origin_models(spark, outlier_dir).collect()
    assert origin_model.rmse == pytest.approx(
        rmse(origin_model, flights[flights.outer >= 70]), rel=1e-7
    )
    fitter = LinearFitter(inputs.flights(spark, outlier_dir), NUMERIC_FEATURES)
    assert fitter.error(fitter.fit(LinearLearner())).rmse == pytest.approx(
        online_model.rmse, rel=1e-6
    )
