"""Tests that correlations use pairwise-complete rows, are numerically stable and need only one scan."""

import math
import statistics
from functools import reduce

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gatecast.dictionary import ALLOWED_NUMERIC_FIELDS
from gatecast.operators import comoments
from gatecast.operators.comoments import PairMoments
from gatecast.operators.correlation import (
    correlation_matrix,
    correlation_matrix_by_group,
    screen_features_by_group,
    screen_features,
)
from gatecast.operators.frames import create_local_df
from gatecast.plans import exploration, exploration_sql
from tests import brute_force, made_up
from tests.compare import assert_tables_equal, query

OFFSET = 2_000_000_000
VALUES = st.sampled_from(
    [*range(-3, 4), 0.5, 1e15, 1e15 + 1, -2e9, math.nan, math.nan, math.inf]
)


@pytest.fixture(scope="module")
def partly_shifted_dir(tmp_path_factory) -> str:
    """Write flights where a third are labelled and only those have a ``flight_num`` near two billion."""
    data_dir = tmp_path_factory.mktemp("shifted")
    flights = made_up.flights(1500, gaps=0)
    for i, flight in enumerate(flights):
        shifted = {"flight_num": OFFSET + flight["taxi_out"] + flight["arr_delay"] // 9}
        flight |= {"arr_delay": None} if i % 3 else shifted
    made_up.write_tables(data_dir, {"flights": flights})
    return str(data_dir)


def reference_correlation(a: np.ndarray, b: np.ndarray) -> float:
    both_finite = np.isfinite(a) & np.isfinite(b)
    if min(len(set(a[both_finite])), len(set(b[both_finite]))) < 2:
        return math.nan
    return statistics.correlation(
        a[both_finite] - a[both_finite].min(), b[both_finite] - b[both_finite].min()
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(VALUES, min_size=4, max_size=4), max_size=30), st.integers(1, 4)
)
def test_merged_partition_moments_match_full_dataset(rows, num_partitions):
    values = np.reshape(rows, (-1, 4)).astype(float).T
    merged = reduce(
        PairMoments.merge,
        map(PairMoments.of, np.array_split(values, num_partitions, axis=1)),
    )
    finite_mask = np.isfinite(values).astype(int)
    assert merged.n.tolist() == (finite_mask @ finite_mask.T).tolist()
    expected = np.array([[reference_correlation(a, b) for b in values] for a in values])
    assert merged.correlations() == pytest.approx(expected, abs=1e-12, nan_ok=True)
    assert np.array_equal(
        merged.correlations(), merged.correlations().T, equal_nan=True
    )


def test_wide_table_with_distinct_null_patterns_matches_pandas(monkeypatch):
    monkeypatch.setattr(comoments, "_CELLS_PER_MERGE", 200_000)
    rng = np.random.default_rng(1)
    values = rng.normal(size=(90, 400)).cumsum(axis=0)
    values[rng.random(values.shape) < 0.3] = np.nan
    expected = pd.DataFrame(values.T).corr().to_numpy()
    assert PairMoments.of(values).correlations() == pytest.approx(expected, abs=1e-12)


def test_large_offset_on_labelled_rows_preserves_precision(spark, partly_shifted_dir):
    flights = brute_force.read(partly_shifted_dir, "flights")[
        list(ALLOWED_NUMERIC_FIELDS)
    ]
    matrix_df = exploration.correlation_matrix(spark, partly_shifted_dir)
    actual = {(row.col_a, row.col_b): row.r for row in matrix_df.collect()}
    assert actual == pytest.approx(flights.corr().stack().to_dict(), abs=1e-6)
    assert_tables_equal(
        matrix_df, query(partly_shifted_dir, exploration_sql.CORRELATIONS), 1e-6
    )

    expected_corr = pytest.approx(
        (flights.flight_num - OFFSET).corr(flights.arr_delay), abs=1e-13
    )
    screening_df = exploration.screen_features(spark, partly_shifted_dir)
    assert screening_df.where("column_name = 'flight_num'").first()[1:] == (
        "kept",
        None,
        expected_corr,
    )
    assert_tables_equal(
        screening_df, query(partly_shifted_dir, exploration_sql.FEATURE_VERDICTS), 1e-6
    )


def test_matrix_and_screening_each_scan_input_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = spark.range(3000, numPartitions=3).mapInArrow(count_rows, "id long")
    df = df.selectExpr(
        "id % 7 x", "id % 7 + id % 2 y", "string(id div 1000) t", "'same' u"
    )
    assert correlation_matrix(df).count() == 4 and rows_read.value == 3000
    verdicts = screen_features(df, "y", ["x"], ["t", "u"]).select("verdict").collect()
    assert verdicts == [("kept",), ("kept",), ("constant",)] and rows_read.value == 6000
    group_verdicts = [
        row.verdict
        for row in screen_features_by_group(df, "t", "y", ["x"], ["t"]).collect()
    ]
    assert group_verdicts == ["kept", "constant"] * 3 and rows_read.value == 9000


@pytest.mark.parametrize(
    ("kind", "odd_keys"),
    [("string", [None, "", "null", "é"]), ("double", [None, math.nan, 0.5])],
)
def test_correlations_are_computed_independently_per_group(
    spark, monkeypatch, kind, odd_keys
):
    monkeypatch.setattr(comoments, "_TASKS_PER_MERGE", 2)
    session = spark.newSession()
    rng = np.random.default_rng(2)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "64")
    keys = [*odd_keys, *map(str if kind == "string" else float, range(1, 200))]
    group_ids = np.r_[
        np.zeros(1000, int), rng.integers(0, 40, 1800), np.arange(len(keys))
    ]
    values = (
        rng.integers(0, 9, (3, len(group_ids))).cumsum(axis=0) + (group_ids % 2) * 1e15
    )
    values[rng.random(values.shape) < 0.2] = np.nan
    rows = [
        (keys[group_id], *row_values)
        for group_id, row_values in zip(group_ids, values.T.tolist(), strict=True)
    ]
    df = create_local_df(session, rows, f"low {kind}, n double, r double, _key double")

    value_cols = ["n", "r", "_key"]
    actual = correlation_matrix_by_group(df.repartition(5), "low", value_cols).collect()
    expected = {
        (repr(key), col_a, col_b): reference_correlation(
            a[group_ids == group_id], b[group_ids == group_id]
        )
        for group_id, key in enumerate(keys)
        for col_a, a in zip(value_cols, values, strict=True)
        for col_b, b in zip(value_cols, values, strict=True)
    }
    assert len(actual) == len(expected)
    actual = {
        (repr(key), a, b): math.nan if r is None else r for key, a, b, _, r in actual
    }
    assert actual == pytest.approx(expected, abs=1e-12, nan_ok=True)


@pytest.mark.parametrize("kind", ["float", "double"])
def test_negative_and_positive_zero_are_grouped_together(spark, kind):
    df = create_local_df(spark, [(-0.0, 1), (0.0, 2), (-0.0, 4)], f"part {kind}, x int")
    assert correlation_matrix_by_group(df, "part", ["x"]).collect() == [
        (0.0, "x", "x", 3, 1.0)
    ]


def test_screening_matches_hand_computed_results(spark):
    rows = [
        (1.0, 5, 1, -2, 1, 0, None, ""),
        (2.0, 5, 2, -4, -1, 0, "a", None),
        (3.0, None, 3, -6, -1, 0, "a", ""),
        (4.0, 5, 4, None, 1, 0, None, " "),
        (None, 5, 9, -18, 0, 1, "a", ""),
    ]
    feature_cols = ["flat", "rising", "mirror", "bent", "unlabelled", "one", "two"]
    feature_ddl = ", ".join(
        map("{} {}".format, feature_cols, ["int"] * 5 + ["string"] * 2)
    )
    screening_df = screen_features(
        create_local_df(spark, rows, f"y double, {feature_ddl}"),
        "y",
        feature_cols[:5],
        feature_cols[5:],
    )
    assert [row[1:] for row in screening_df.collect()] == [
        ("constant", None, None),
        ("kept", None, pytest.approx(1)),
        ("redundant", "rising", pytest.approx(-1)),
        ("weak", None, pytest.approx(0)),
        ("redundant", "rising", None),
        ("constant", None, None),
        ("kept", None, None),
    ]
