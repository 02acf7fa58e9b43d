"""Test standard errors against the textbook formulas evaluated on a dense matrix."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from gatecast.models.features import ALL_NUMERIC_FEATURES, NUMERIC_FEATURES
from gatecast.models.inference import compute_coefficient_table
from gatecast.operators.frames import create_local_df
from gatecast.plans import inputs, linear
from tests import brute_force
from tests.compare import assert_rows_equal

NULL_STATISTICS = (None,) * 5


def collect_coefficient_stats(spark, rows) -> list[tuple]:
    df = create_local_df(
        spark, rows, "arr_delay long, dep_delay long, taxi_out long, day int"
    )
    return [
        row[2:]
        for row in compute_coefficient_table(df, NUMERIC_FEATURES, ["day"]).collect()
    ]


def test_all_statistics_match_dense_formulas(spark, data_dir):
    flights = brute_force.complete(
        brute_force.read_labelled_flights(data_dir), ALL_NUMERIC_FEATURES
    )
    train = flights[flights.outer < 70]
    x = np.c_[np.ones(len(train)), train[list(ALL_NUMERIC_FEATURES.numeric)]]
    y = train.arr_delay.to_numpy()
    x_pinv = np.linalg.pinv(x)
    coefficients = x_pinv @ y
    residuals = y - x @ (x_pinv @ y)
    std_errors = np.sqrt(
        (x_pinv**2).sum(axis=1) * (residuals**2).sum() / (len(y) - x.shape[1])
    )
    day_ids = train.groupby(["flight_year", "flight_month", "day_of_month"]).ngroup()
    clustered_std_errors = [
        np.linalg.norm(np.bincount(day_ids, weights * residuals)) for weights in x_pinv
    ]
    auxiliary_rss = (
        np.linalg.lstsq(np.delete(x, j, 1), x[:, j])[1][0] for j in range(1, 13)
    )
    vifs = [
        None,
        *(len(y) * x[:, j].var() / rss for j, rss in enumerate(auxiliary_rss, 1)),
    ]
    columns = (
        [len(y)] * 13,
        coefficients,
        std_errors,
        coefficients / std_errors,
        clustered_std_errors,
        vifs,
    )
    expected = list(
        zip(["intercept", *ALL_NUMERIC_FEATURES.numeric], *columns, strict=True)
    )
    assert_rows_equal(
        linear.coefficient_significance(spark, data_dir).collect(), expected, 1e-8
    )


def test_large_offset_changes_only_the_intercept(spark, awkward_dir):
    train_df = inputs.load_train_set(spark, awkward_dir)
    shifted_df = train_df.withColumn("taxi_out", col("taxi_out") + 1e12)
    original, shifted = (
        compute_coefficient_table(df, NUMERIC_FEATURES, ["dest"]).collect()
        for df in (train_df, shifted_df)
    )
    assert_rows_equal(shifted[1:], original[1:])


def test_constant_feature_is_excluded(spark):
    stats = collect_coefficient_stats(
        spark, [(1, 0, 7, 1), (3, 0, 7, 2), (4, 2, 7, 1), (8, 2, 7, 2)]
    )
    assert stats[0] == pytest.approx((2, 2.5**0.5, 2 / 2.5**0.5, 0.5**0.5, None))
    assert stats[1] == pytest.approx((2, 1.25**0.5, 2 / 1.25**0.5, 0.125**0.5, 1))
    assert stats[2] == NULL_STATISTICS


def test_perfect_fit_has_null_t_values(spark):
    stats = collect_coefficient_stats(
        spark, [(5 + 3 * i - i % 3, i, i % 3, i % 2) for i in range(9)]
    )
    assert [row[:4] for row in stats] == [
        (pytest.approx(b), 0, None, 0) for b in (5, 3, -1)
    ]


@pytest.mark.parametrize(
    "rows",
    [
        [(i * i % 7, i, 2_000_000_000 - 3 * i, i) for i in range(50)],
        [(1, 0, 0, 1), (2, 1, 0, 2), (4, 0, 1, 3)],
    ],
    ids=["dependent", "too few"],
)
def test_statistics_are_null_for_collinear_features_or_too_few_rows(spark, rows):
    assert collect_coefficient_stats(spark, rows) == [NULL_STATISTICS] * 3
