"""Unit tests for operators and column functions on small inputs with known results."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import Window
from pyspark.sql.functions import asc, col, desc, lit, row_number, when

from gatecast.functions.numbers import parse_integer, parse_number, round_down
from gatecast.functions.ridge import RidgeExpressions
from gatecast.models.encoding import (
    FEATURES_COL,
    collect_vocabularies,
    fit_encoder,
    fit_vocabularies,
)
from gatecast.models.features import AIRPORT_FEATURES, NUMERIC_FEATURES, Features
from gatecast.operators import joins
from gatecast.operators.audit import audit
from gatecast.operators.correlation import (
    correlation_matrix,
    rank_correlations,
    screen_features,
)
from gatecast.operators.evaluation import regression_metrics
from gatecast.operators.frames import (
    RowLimitExceededError,
    collect_bounded,
    create_local_df,
)
from gatecast.operators.prepare import drop_leakage_columns, build_model_table
from gatecast.operators.profile import describe
from gatecast.operators.ranks import with_row_numbers
from gatecast.operators.split import train_test_split
from gatecast.plans import inputs, preparation
from tests import brute_force, made_up

NAN, INF = float("nan"), float("inf")
few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_numeric_strings(spark, ansi):
    expected = {
        " 7 ": (7, 7.0),
        "-14": (-14, -14.0),
        "+007": (7, 7.0),
        "2147483648": (None, 2147483648.0),
        "7.0": (None, 7.0),
        "1e2": (None, 100.0),
        "-Infinity": (None, -INF),
        **dict.fromkeys(
            ["NA", "", " ", "7min", "7d", "0x1p3", "inf", "7\n", "-"], (None, None)
        ),
    }
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    df = session.createDataFrame(
        [(text,) for text in [*expected, "NaN"]], "text string"
    )
    actual = df.select("text", parse_integer(df.text), parse_number(df.text)).collect()
    assert {
        text: (integer, number) for text, integer, number in actual[:-1]
    } == expected
    assert math.isnan(actual[-1][2])


def test_round_down(spark):
    df = spark.createDataFrame(
        [(-15.0,), (-1.0,), (-1e-9,), (14.9,), (1e300,)], "x double"
    )
    assert [r[0] for r in df.select(round_down(df.x, 15)).collect()] == [
        -15,
        -15,
        -15,
        0,
        None,
    ]


def test_metrics_match_mllib(spark):
    pairs = [(2.5, 3.0), (0.0, -0.5), (2.0, 2.0), (8.0, 7.0)]
    incomplete_pairs = [(None, 1.0), (1.0, None)]
    df = spark.createDataFrame(
        pairs + incomplete_pairs, "prediction double, label double"
    )
    evaluators = (
        RegressionEvaluator(metricName=name) for name in ("rmse", "mae", "r2", "var")
    )
    expected = (4, *(evaluator.evaluate(df.dropna()) for evaluator in evaluators))
    assert tuple(regression_metrics(df).first()) == pytest.approx(expected)
    assert regression_metrics(df.withColumn("label", lit(0.1))).first().r2 is None
    assert regression_metrics(df.limit(0)).first() == (0, None, None, None, None)


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame(
        [(1.0,), (2.0,), (3.0,), (10.0,), (None,), (NAN,)], "x double"
    )
    actual = describe(df).first()
    assert (actual.n, actual.q1, actual.median, actual.q3) == (4, 1.75, 2.5, 4.75)


values = st.one_of(
    st.none(), st.integers(-3, 3).map(float), st.floats(-1e4, 1e4, width=16)
)


@few_examples
@given(st.lists(st.tuples(values, values, values), min_size=8, max_size=40))
def test_summaries_match_pandas(spark, rows):
    df = create_local_df(spark, rows, "a double, b double, c double")
    pandas_df = pd.DataFrame(rows, columns=list("abc"), dtype=float)

    def assert_close(actual, expected):
        np.testing.assert_allclose(
            np.array(actual, float), np.array(expected, float), atol=1e-7
        )

    assert_close(
        [row[1:] for row in sorted(describe(df).collect())], pandas_df.describe().T
    )
    assert_close(
        [row.r for row in correlation_matrix(df).collect()],
        pandas_df.corr().to_numpy().ravel(),
    )
    spearman_rows = sorted(rank_correlations(df, ["a", "b"], "c").collect())
    assert_close([row.rho for row in spearman_rows], pandas_df.corr("spearman").c[:2])


def test_feature_screening_applies_first_matching_rule(spark):
    rows = [(y, 5, y % 2, -(y % 2), y * y, y, "x", None) for y in range(1, 42)]
    df = spark.createDataFrame(
        rows,
        "y int, flat int, odd int, even int, square int, same int, one string, none string",
    )
    result_df = screen_features(
        df, "y", ["flat", "odd", "even", "square", "same"], ["one", "none"]
    )
    assert [row[:3] for row in result_df.collect()] == [
        ("flat", "constant", None),
        ("odd", "weak", None),
        ("even", "redundant", "odd"),
        ("square", "kept", None),
        ("same", "redundant", "square"),
        ("one", "constant", None),
        ("none", "constant", None),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join_regardless_of_broadcast_threshold(
    spark, monkeypatch, how
):
    monkeypatch.setattr(joins, "HOT_KEYS", 3)
    keys = ["hub"] * 40 + [None] * 30 + ["unlisted"] * 20 + [f"k{i}" for i in range(20)]
    df = spark.createDataFrame(list(enumerate(keys)), "id int, key string")
    lookup_df = spark.createDataFrame(
        [("hub", 0), (None, 1), ("k3", 2), ("z", 3)], "key string, v int"
    )
    expected = Counter(df.join(lookup_df, ["key"], how).collect())
    for threshold in (0, joins.BROADCAST_THRESHOLD_BYTES):
        assert (
            Counter(joins.lookup_join(df, lookup_df, ["key"], how, threshold).collect())
            == expected
        )


def test_row_numbers_are_contiguous_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    group = when(col("id") % 10 > 0, "hub")
    df = session.range(1000).select(
        group.alias("group"), "id", (col("id") % 3).alias("n")
    )
    order = [desc("n"), asc("id")]
    window = Window.partitionBy("group").orderBy(*order)
    expected_df = df.withColumn("k", row_number().over(window) - 1)
    assert set(with_row_numbers(df, ["group"], order, "k").collect()) == set(
        expected_df.collect()
    )


def test_vocabularies_from_index_match_fitted_vocabularies(spark, awkward_dir):
    index_df = preparation.airport_index(spark, awkward_dir)
    vocabularies = collect_vocabularies(index_df, AIRPORT_FEATURES.categorical)
    assert vocabularies == fit_vocabularies(
        inputs.load_train_set(spark, awkward_dir), AIRPORT_FEATURES
    )
    assert all(
        vocabularies[row.role][row.code_index] == row.code for row in index_df.collect()
    )


def test_collect_bounded_returns_all_rows_or_raises(spark):
    assert collect_bounded(spark.range(10), 10).num_rows == 10
    with pytest.raises(RowLimitExceededError):
        collect_bounded(spark.range(11), 10)


@pytest.mark.parametrize("key", ["id", None])
def test_split_is_complete_and_stable_under_repartitioning_and_filtering(spark, key):
    df = spark.range(5000)
    train_ids, test_ids = (
        {row.id for row in split_df.collect()} for split_df in train_test_split(df, key)
    )
    assert train_ids | test_ids == set(range(5000))
    assert not train_ids & test_ids
    assert len(train_ids) == pytest.approx(3500, rel=0.03)
    subset_train_df, _ = train_test_split(df.where("id < 900").repartition(3), key)
    assert {row.id for row in subset_train_df.collect()} == {
        i for i in train_ids if i < 900
    }


def test_encoder_fits_vocabularies_sequentially_and_skips_invalid_rows(spark):
    ddl = "origin string, dest string, arr_delay int, dep_delay double, taxi_out int"
    train_rows = [("B", "X", 1, 1.0, 1), ("B", "Y", 1, 1.0, 1), ("A", "X", 1, None, 1)]
    excluded_rows = [(None, "Z", 1, 1.0, 1), ("C", "X", None, 1.0, 1)]
    train_df = spark.createDataFrame([*train_rows, *excluded_rows], ddl)
    assert fit_vocabularies(train_df, AIRPORT_FEATURES) == {
        "origin": ["B", "A"],
        "dest": ["X", "Y"],
    }
    unknown_code_rows = [
        ("C", "X", 0, 1.0, 1),
        (None, "X", 0, 1.0, 1),
        ("A", "Z", 0, 1.0, 1),
    ]
    test_df = spark.createDataFrame(
        [("A", "Y", None, 5.0, 16), ("A", "X", 0, NAN, 1), *unknown_code_rows], ddl
    )
    encoded_rows = fit_encoder(train_df, AIRPORT_FEATURES).transform(test_df).collect()
    assert [list(row[FEATURES_COL]) for row in encoded_rows] == [[0, 1, 0, 1, 5, 16]]
    assert fit_encoder(train_df, NUMERIC_FEATURES).transform(test_df).count() == 4


def test_ridge_expressions_with_three_features(spark, awkward_dir):
    features = Features(("dep_delay", "taxi_out", "distance"))
    ridge = RidgeExpressions(features.label, features.numeric)
    flights_df = inputs.flights(spark, awkward_dir).where(features.complete())
    moments_df = flights_df.agg(ridge.moments().alias("s"))
    fitted_df = moments_df.withColumn("model", ridge.fit(moments_df.s))
    actual = fitted_df.select(
        "model.*", ridge.rmse(fitted_df.model, moments_df.s)
    ).first()
    complete_rows = brute_force.complete(
        brute_force.read(awkward_dir, "flights"), features
    )
    expected = brute_force.fit(complete_rows, features)
    assert tuple(actual) == pytest.approx(
        (*expected.terms().values(), expected.rmse(complete_rows))
    )


def test_build_model_table_does_not_require_leakage_columns(spark, awkward_dir):
    flights_df = inputs.flights(spark, awkward_dir)
    assert (
        build_model_table(drop_leakage_columns(flights_df)).collect()
        == build_model_table(flights_df).collect()
    )


def test_audit_lists_rule_violations_per_flight(spark):
    leap_day = {
        "flight_year": 2000,
        "flight_month": 2,
        "day_of_month": 29,
        "day_of_week": 2,
    }
    flights = [
        {"flight_id": 1, **leap_day, "origin": "HUB", "dep_time": 2400},
        {"flight_id": 2, **leap_day, "flight_year": 1900, "origin": "hub"},
        {"flight_id": 3, **leap_day, "day_of_week": 3, "cancelled": 1, "arr_delay": 0},
        {"flight_id": 4, **leap_day, "flight_year": 2**31 - 1, "crs_arr_time": 1260},
        {"flight_id": 5},
    ]
    airports = made_up.to_arrow_table("airports", [{"airport_code": "HUB"}])
    tables = (
        spark.createDataFrame(t)
        for t in (made_up.to_arrow_table("flights", flights), airports)
    )
    assert dict(audit(*tables)[1].collect()) == {
        2: ["year", "date", "origin"],
        3: ["weekday", "cancelled_with_label"],
        4: ["year", "date", "crs_arr_time"],
    }
