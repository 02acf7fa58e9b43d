"""Test that sketches, bootstrap bands and samples stay within their error bounds."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, floor, lit

from gatecast.models.features import NUMERIC_FEATURES
from gatecast.operators import profile, scatter
from gatecast.plans import evaluation, exploration
from tests import brute_force


@pytest.fixture(params=["data_dir", "awkward_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def assert_near_rank(
    estimate: float, values, quantile: float, rank_error: float
) -> None:
    sorted_values, n = np.sort(values), len(values)
    low = sorted_values[max(math.floor((quantile - rank_error) * n - 1), 1) - 1]
    high = sorted_values[min(math.ceil((quantile + rank_error) * n + 1), n) - 1]
    assert low - 1e-9 <= estimate <= high + 1e-9


def filter_by_value(df: pd.DataFrame, column: str, value) -> pd.DataFrame:
    return df[df[column].isna() if value is None else df[column] == value]


def test_yearly_summaries(spark, tables):
    flights = brute_force.read(tables, "flights")
    actual = exploration.describe_by_year_approx(spark, tables).collect()
    assert len(actual) == 4 * flights.flight_year.nunique(dropna=False)
    for row in actual:
        column = filter_by_value(flights, "flight_year", row.flight_year)[
            row.column_name
        ]
        values = column.dropna()
        assert (row.n, row.n_null) == (len(values), len(column) - len(values))
        if values.empty:
            assert row[4:] == (None,) * 5
            continue
        assert row.mean == pytest.approx(values.mean())
        for estimate, quantile in zip(row[5:], (0.25, 0.5, 0.75, 0.99), strict=True):
            assert_near_rank(estimate, values, quantile, 0.001)


def test_error_quantiles(spark, tables):
    flights = brute_force.complete(
        brute_force.read_labelled_flights(tables), NUMERIC_FEATURES
    )
    model = brute_force.fit(flights[flights.outer < 70], NUMERIC_FEATURES)
    test = flights[flights.outer >= 70]
    actual = evaluation.error_quantiles_approx(spark, tables).collect()
    assert len(actual) == test.origin.nunique(dropna=False)
    for row in actual:
        errors = np.abs(model.errors(filter_by_value(test, "origin", row.origin)))
        assert row.n == len(errors)
        for estimate, quantile in zip(row[2:], (0.5, 0.9, 0.99), strict=True):
            assert_near_rank(estimate, errors, quantile, 0.001)


def test_merged_quantile_sketches_stay_within_error_bound(spark):
    df = spark.range(200_000, numPartitions=64).withColumn("all", lit(0))
    (summary,) = profile.describe_by(df, "all", ["id"], profile.QUARTILES).collect()
    for name, quantile in profile.QUARTILES.items():
        assert_near_rank(
            summary[name], np.arange(200_000), quantile, 1 / profile.QUANTILE_ACCURACY
        )


def test_distinct_counts(spark, tables):
    flights = brute_force.read(tables, "flights")
    flights["route"] = flights.origin + "\0" + flights.dest
    actual = exploration.category_counts_approx(spark, tables).collect()
    assert len(actual) == 6 * (flights.flight_year.nunique(dropna=False) + 1)
    for row in actual:
        year = int(row.period) if row.period.isdigit() else None
        period_df = (
            flights
            if row.period == "all"
            else filter_by_value(flights, "flight_year", year)
        )
        values = period_df[row.category].dropna()
        assert row.n == len(values)
        assert row.n_distinct == pytest.approx(len(set(values)), rel=0.03)


def test_distinct_counts_on_high_cardinality_and_empty_input(spark, empty_dir):
    df = spark.range(600_000).withColumn("half", col("id") % 2)
    actual = profile.distinct_counts(
        df, "half", {"value": floor(col("id") / 2)}
    ).collect()
    assert [row.n_distinct for row in actual] == pytest.approx([300_000] * 3, rel=0.03)
    empty_counts = exploration.category_counts_approx(spark, empty_dir).collect()
    assert [(row.period, row.n, row.n_distinct) for row in empty_counts] == [
        ("all", 0, 0)
    ] * 6


def test_trend_band_matches_row_level_bootstrap(spark, tables):
    band = exploration.trend_band(spark, tables).orderBy("point").toPandas()
    points = brute_force.read(tables, "flights").dropna(
        subset=["arr_delay", "distance"]
    )
    x = points.arr_delay.to_numpy()
    y = points.distance.to_numpy()
    grid = np.linspace(x.min(), x.max(), 100)
    assert list(band.x) == pytest.approx(grid)
    assert list(band.fit) == pytest.approx(np.polyval(np.polyfit(x, y, 1), grid))

    rng = np.random.default_rng(0)
    resamples = (rng.integers(len(x), size=len(x)) for _ in range(4000))
    lines = [
        np.polyval(np.polyfit(x[indices], y[indices], 1), grid) for indices in resamples
    ]
    lower, upper = np.percentile(lines, [2.5, 97.5], axis=0)
    assert (np.abs(band.lower - lower) < 0.1 * (upper - lower)).all()
    assert (np.abs(band.upper - upper) < 0.1 * (upper - lower)).all()


@pytest.mark.parametrize(("xs", "size"), [([], 0), ([3, 3, 3], 0), ([1, 2], 100)])
def test_trend_band_requires_two_distinct_x_values(spark, xs, size):
    df = spark.createDataFrame(
        [(i, x, i) for i, x in enumerate(xs)], "id int, x int, y int"
    )
    band = scatter.bootstrap_trend_band(df, "x", "y", "id").collect()
    assert len(band) == size
    assert all(row.lower <= row.upper for row in band)


def test_sample_is_uniform_and_preserves_values(spark, data_dir):
    sample = exploration.scatter_sample(spark, data_dir).toPandas()
    points = brute_force.read(data_dir, "flights").dropna(
        subset=["arr_delay", "distance"]
    )
    assert sample.flight_id.nunique() == len(sample.merge(points)) == 10_000
    for key_fn in (
        lambda df: df.flight_year,
        lambda df: df.origin,
        lambda df: df.arr_delay >= 15,
    ):
        sample_freq, population_freq = (
            key_fn(df).value_counts(normalize=True) for df in (sample, points)
        )
        assert sample_freq.sub(population_freq, fill_value=0).abs().max() < 0.025


def test_sample_ignores_partitioning_and_returns_all_rows_of_small_table(spark):
    df = spark.range(5000)
    sample = scatter.uniform_sample(df, "id", 100).collect()
    assert len(set(sample)) == 100
    assert scatter.uniform_sample(df.repartition(7), "id", 100).collect() == sample
    assert scatter.uniform_sample(df, "id", 6000).count() == 5000
