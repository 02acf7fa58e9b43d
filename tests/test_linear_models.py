"""Test linear models that cannot be expressed in SQL against dense single-machine fits."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from gatecast.jobs.experiment import fit_mllib_pipeline
from gatecast.jobs.study import EXTRA_FEATURES, STUDY_FEATURE_SETS
from gatecast.models import tuning
from gatecast.models.backtest import backtest_with_categoricals
from gatecast.models.features import (
    AIRPORT_FEATURES,
    ALL_NUMERIC_FEATURES,
    NUMERIC_FEATURES,
    Features,
)
from gatecast.models.linear import LinearLearner, LinearFitter
from gatecast.models.robust import fit_huber
from gatecast.models.solvers import ConvergenceError
from gatecast.models.trees import (
    GradientBoostingLearner,
    RandomForestLearner,
    fit_tree_learners,
)
from gatecast.models.tuning import PARAM_GRID, grid_search
from gatecast.models.wide import fit_wide
from gatecast.operators.frames import RowLimitExceededError
from gatecast.plans import evaluation, experiments, inputs, linear, preparation
from gatecast.storage.models import ModelStore
from tests import brute_force, made_up
from tests.compare import assert_rows_equal


@pytest.fixture(scope="module")
def rows(awkward_dir):
    return brute_force.read_labelled_flights(awkward_dir)


@pytest.fixture(scope="module")
def train(rows):
    return rows[rows.outer < 70]


@pytest.fixture(scope="module")
def test(rows):
    return rows[rows.outer >= 70]


def make_numeric_df(spark, *rows):
    return spark.createDataFrame(
        rows, "arr_delay double, dep_delay double, taxi_out double"
    )


def mean_huber_loss(abs_errors: np.ndarray) -> float:
    return np.where(abs_errors <= 15, abs_errors**2 / 2, 15 * (abs_errors - 7.5)).mean()


def test_airport_effects(spark, awkward_dir, train):
    actual = dict(linear.airport_effects(spark, awkward_dir).collect())
    assert actual == pytest.approx(
        brute_force.fit(train, AIRPORT_FEATURES).terms(), abs=1e-8
    )


def test_airport_effects_on_realistic_flights(spark, data_dir):
    flights = brute_force.read_labelled_flights(data_dir)
    expected = brute_force.fit(flights[flights.outer < 70], AIRPORT_FEATURES).terms()
    actual = dict(linear.airport_effects(spark, data_dir).collect())
    assert actual == pytest.approx(expected, abs=1e-8)


def test_grid_search_with_airports_skips_unknown_codes_and_refits(
    spark, awkward_dir, train, test
):
    search = grid_search(inputs.load_train_set(spark, awkward_dir), AIRPORT_FEATURES)
    inner_train = train[train.inner < 70]
    validation = train[train.inner >= 70]
    param_sets = [
        (learner.strength, learner.fit_intercept, learner.penalty)
        for learner in PARAM_GRID
    ]
    candidates = [
        brute_force.fit(inner_train, AIRPORT_FEATURES, *params) for params in param_sets
    ]
    scorable = brute_force.filter_scorable(
        validation, AIRPORT_FEATURES, candidates[0].codes
    )
    assert len(scorable) < len(brute_force.complete(validation, AIRPORT_FEATURES))
    assert {error.n for error in search.errors} == {len(scorable)}
    expected = [candidate.rmse(scorable) for candidate in candidates]
    assert [error.rmse for error in search.errors] == pytest.approx(expected, rel=1e-6)
    assert search.best == np.argmin(expected)

    best_model = brute_force.fit(train, AIRPORT_FEATURES, *param_sets[search.best])
    scored_df = search.model.transform(inputs.held_out(spark, awkward_dir)).orderBy(
        "flight_id"
    )
    predictions = best_model.predict(
        brute_force.filter_scorable(test, AIRPORT_FEATURES, best_model.codes)
    )
    assert [row.prediction for row in scored_df.collect()] == pytest.approx(
        predictions, abs=1e-5
    )


@pytest.mark.parametrize("setting", PARAM_GRID, ids=str)
def test_coefficients_match_mllib_across_param_grid(spark, awkward_dir, setting):
    train_df = inputs.load_train_set(spark, awkward_dir)
    model = setting.fit(train_df, NUMERIC_FEATURES)
    mllib_model = fit_mllib_pipeline(train_df, NUMERIC_FEATURES, setting).stages[-1]
    expected = [mllib_model.intercept, *mllib_model.coefficients]
    assert [value for _, value in model.terms()] == pytest.approx(expected, abs=1e-4)


def test_high_cardinality_fit_minimises_objective(spark):
    rng, n = np.random.default_rng(0), 40_000
    (origin, dest), delay = rng.integers(3000, size=(2, n)), rng.normal(9, 30, n)
    label = delay + origin % 7 - dest % 5 + rng.normal(0, 5, n)
    columns = {"arr_delay": label, "dep_delay": delay, "origin": origin, "dest": dest}
    features = Features(("dep_delay",), ("origin", "dest"))
    model = LinearLearner().fit(spark.createDataFrame(pd.DataFrame(columns)), features)
    assert len(model.terms()) == 6002

    effects = [
        np.array([by_code[str(i)] for i in range(3000)])
        for by_code in model.effects.values()
    ]
    slope = model.slopes["dep_delay"]
    shrinkage = 0.1 / label.std()
    residuals = (
        label - model.intercept - slope * delay - effects[0][origin] - effects[1][dest]
    )
    assert residuals.mean() == pytest.approx(0, abs=1e-10)
    assert np.mean(residuals * delay) / (shrinkage * delay.var()) == pytest.approx(
        slope, abs=1e-6
    )
    for codes, coefficients in zip((origin, dest), effects, strict=True):
        frequency = np.bincount(codes) / n
        expected = (
            np.bincount(codes, residuals)
            / n
            / (shrinkage * frequency * (1 - frequency))
        )
        assert coefficients == pytest.approx(expected, abs=1e-6)


def test_fit_raises_when_limits_are_exceeded(spark, awkward_dir):
    train_df = inputs.load_train_set(spark, awkward_dir)
    fitter = LinearFitter(train_df, AIRPORT_FEATURES)
    for penalty in ("ridge", "lasso"):
        with pytest.raises(ConvergenceError):
            fitter.fit(LinearLearner(penalty=penalty, max_steps=3))
    with pytest.raises(RowLimitExceededError):
        LinearLearner(max_sums=10).fit(train_df, AIRPORT_FEATURES)


def test_tuning_and_tree_learners_enforce_caller_limits(spark, awkward_dir):
    train_df = inputs.load_train_set(spark, awkward_dir)
    limited_learner = LinearLearner(max_sums=2)
    for run_fit in (
        lambda: tuning.cross_validate(train_df, NUMERIC_FEATURES, [limited_learner]),
        lambda: tuning.forward_selection(
            train_df, NUMERIC_FEATURES, 1, limited_learner
        ),
        lambda: tuning.lasso_path(train_df, NUMERIC_FEATURES, [1.0], limited_learner),
        lambda: tuning.learning_curve(train_df, NUMERIC_FEATURES, [7], limited_learner),
        lambda: RandomForestLearner(max_codes=2).fit(train_df, AIRPORT_FEATURES),
        lambda: fit_tree_learners(
            train_df, AIRPORT_FEATURES, [GradientBoostingLearner(max_codes=2)]
        ),
    ):
        with pytest.raises(RowLimitExceededError):
            run_fit()


def test_backtest_is_unchanged_when_effects_exceed_collect_limit(spark, awkward_dir):
    flights_df = inputs.flights(spark, awkward_dir)
    features = NUMERIC_FEATURES.plus((), ("unique_carrier",))
    learners = LinearLearner(), LinearLearner(max_sums=12)
    results = (
        backtest_with_categoricals(flights_df, features, "flight_year", learner)
        for learner in learners
    )
    assert_rows_equal(*(result.collect() for result in results))


def test_large_feature_offset_changes_only_intercept(spark, awkward_dir, train):
    shifted_df = inputs.load_train_set(spark, awkward_dir).withColumn(
        "taxi_out", col("taxi_out") + 2e9
    )
    actual = dict(LinearLearner().fit(shifted_df, AIRPORT_FEATURES).terms())
    expected = brute_force.fit(train, AIRPORT_FEATURES)
    assert actual | {"intercept": expected.intercept} == pytest.approx(
        expected.terms(), abs=1e-5
    )


def test_monthly_backtest(spark, tmp_path):
    months = (
        {"flight_year": 2007 + i % 2, "flight_month": i % 5 * 4} for i in range(1500)
    )
    records = [
        flight | month
        for flight, month in zip(made_up.flights(1500), months, strict=True)
    ]
    made_up.write_tables(tmp_path, {"flights": records})
    history = brute_force.read_labelled_flights(str(tmp_path)).query(
        "1 <= flight_month <= 12"
    )
    month_index = history.flight_year * 12 + history.flight_month
    expected = []
    for test_month in sorted(set(month_index))[1:]:
        train_rows = history[month_index < test_month]
        test_rows = brute_force.complete(
            history[month_index == test_month], NUMERIC_FEATURES
        )
        model = brute_force.fit(train_rows, AIRPORT_FEATURES)
        with_codes = brute_force.complete(test_rows, AIRPORT_FEATURES)
        scorable = brute_force.filter_scorable(test_rows, AIRPORT_FEATURES, model.codes)
        n_train = len(brute_force.complete(train_rows, AIRPORT_FEATURES))
        errors = model.errors(scorable)
        counts = (
            n_train,
            len(test_rows) - len(with_codes),
            len(with_codes) - len(scorable),
            len(scorable),
        )
        year_month = (
            test_rows.flight_year.iloc[0].item(),
            test_rows.flight_month.iloc[0].item(),
        )
        expected.append(
            (
                *year_month,
                *counts,
                model.rmse(scorable),
                np.abs(errors).mean(),
                errors.mean(),
            )
        )
    actual = linear.monthly_backtest_airports(spark, str(tmp_path)).collect()
    assert_rows_equal(actual, expected, 1e-7)


def test_mllib_pipeline_with_airports(spark, awkward_dir, train, test):
    model = fit_mllib_pipeline(
        inputs.load_train_set(spark, awkward_dir), AIRPORT_FEATURES, LinearLearner()
    )
    scored_df = model.transform(inputs.held_out(spark, awkward_dir)).orderBy(
        "flight_id"
    )
    reference = brute_force.fit(train, AIRPORT_FEATURES)
    expected = reference.predict(
        brute_force.filter_scorable(test, AIRPORT_FEATURES, reference.codes)
    )
    assert [row.prediction for row in scored_df.collect()] == pytest.approx(
        expected, abs=1e-6
    )


def test_lasso_path(spark, awkward_dir, train):
    expected = []
    for step, strength in enumerate((10.0, 3.0, 1.0, 0.1, 0.01), 1):
        model = brute_force.fit(train, ALL_NUMERIC_FEATURES, strength, penalty="lasso")
        effects = zip(
            ALL_NUMERIC_FEATURES.numeric,
            (model.slopes * model.sd).tolist(),
            strict=True,
        )
        expected += [(step, feature, strength, effect) for feature, effect in effects]
    actual = linear.lasso_path(spark, awkward_dir).collect()
    assert_rows_equal(actual, expected, 1e-6)
    assert sum(row.effect != 0 for row in actual if row.step == 1) < 3


def test_forward_selection(spark, awkward_dir, train):
    complete_rows = brute_force.complete(train, ALL_NUMERIC_FEATURES)
    selected, expected = (), []
    for step in range(1, 6):
        rmse_by_feature = {
            column: brute_force.fit(
                complete_rows[complete_rows.inner < 70], Features((*selected, column))
            ).rmse(complete_rows[complete_rows.inner >= 70])
            for column in ALL_NUMERIC_FEATURES.numeric
            if column not in selected
        }
        selected += (min(rmse_by_feature, key=rmse_by_feature.get),)
        expected.append((step, selected[-1], rmse_by_feature[selected[-1]]))
    assert_rows_equal(linear.forward_selection(spark, awkward_dir).collect(), expected)


def test_learning_curve(spark, awkward_dir, rows):
    complete_rows = brute_force.complete(rows, AIRPORT_FEATURES)
    expected = []
    for train_pct in (7, 14, 35, 70):
        train_rows = complete_rows[complete_rows.outer < train_pct]
        test_rows = complete_rows[complete_rows.outer >= 70]
        model = brute_force.fit(train_rows, AIRPORT_FEATURES)
        expected.append(
            (
                train_pct,
                len(train_rows),
                model.rmse(train_rows),
                len(test_rows),
                model.rmse(test_rows),
            )
        )
    assert_rows_equal(linear.learning_curve(spark, awkward_dir).collect(), expected)


def test_feature_sets_are_compared_on_same_rows(spark, awkward_dir, train, test):
    all_features = STUDY_FEATURE_SETS["all_allowed"]
    train, test = (
        split.assign(**{c: split[c].map(repr) for c in EXTRA_FEATURES})
        for split in (train, test)
    )
    train_rows = brute_force.complete(train, all_features)
    scorable = brute_force.filter_scorable(
        test, all_features, brute_force.get_known_codes(train_rows, all_features)
    )
    feature_sets = STUDY_FEATURE_SETS | {
        "all_allowed": all_features.plus(categorical=EXTRA_FEATURES)
    }
    expected = [
        (name, *brute_force.fit(train_rows, f).accuracy(scorable))
        for name, f in feature_sets.items()
    ]
    assert_rows_equal(
        experiments.compare_feature_sets(spark, awkward_dir).collect(), expected
    )


@pytest.mark.parametrize(
    ("report", "further"),
    [(linear.wide_linear_model, ()), (linear.route_aircraft_model, ("route",))],
)
def test_wide_model_matches_dense_fit(spark, awkward_dir, train, test, report, further):
    train, test = (
        split.assign(route=split.origin + " to " + split.dest)
        for split in (train, test)
    )
    features = AIRPORT_FEATURES.plus(
        categorical=("unique_carrier", "tail_num", *further)
    )
    train_rows = brute_force.complete(train, features)
    model = brute_force.fit(train_rows, features)
    penalty = (
        0.1 * np.sum((model.sd * model.slopes) ** 2) / train_rows.arr_delay.std(ddof=0)
    )
    scorable = brute_force.filter_scorable(test, features, model.codes)
    objective = model.rmse(train_rows) ** 2 + penalty
    expected = (
        len(model.slopes),
        len(train_rows),
        objective,
        len(scorable),
        model.rmse(scorable),
    )
    assert_rows_equal(report(spark, awkward_dir).collect(), [expected])


def test_single_category_wide_column_has_no_effect(spark, awkward_dir):
    train_df = inputs.load_train_set(spark, awkward_dir).withColumn(
        "tail_num", lit("T")
    )
    model = fit_wide(train_df, NUMERIC_FEATURES, "tail_num")
    assert dict(model.narrow.terms()) == pytest.approx(
        dict(LinearLearner().fit(train_df, NUMERIC_FEATURES).terms())
    )
    assert model.effects.collect() == [("T", 0.0)]


def test_robust_fit_minimises_huber_loss(spark, data_dir):
    (actual,) = linear.robust_linear_fit(spark, data_dir).collect()
    complete_rows = brute_force.complete(
        brute_force.read_labelled_flights(data_dir), NUMERIC_FEATURES
    )
    x = np.column_stack(
        [np.ones(len(complete_rows)), complete_rows.dep_delay, complete_rows.taxi_out]
    )
    residuals = complete_rows.arr_delay.to_numpy() - x @ actual[1:4]
    is_train = (complete_rows.outer < 70).to_numpy()
    abs_errors = np.abs(residuals)
    assert (
        np.abs(np.clip(residuals[is_train], -15, 15) @ x[is_train]).max()
        / is_train.sum()
        < 1e-8
    )
    loss = mean_huber_loss(abs_errors[is_train])
    test_metrics = (
        (~is_train).sum(),
        np.sqrt(np.mean(abs_errors[~is_train] ** 2)),
        abs_errors[~is_train].mean(),
    )
    assert (actual.n_train, *actual[4:]) == pytest.approx(
        (is_train.sum(), loss, *test_metrics), rel=1e-9
    )


def test_robust_fit_ignores_outlier_magnitude(spark):
    inliers = [
        (2.0 * x + t + x % 3, float(x), float(t)) for x in range(12) for t in range(5)
    ]
    models = [
        fit_huber(
            make_numeric_df(spark, *inliers, (label, 3.0, 1.0)), NUMERIC_FEATURES
        ).model
        for label in (100.0, 1e6)
    ]
    assert dict(models[0].terms()) == pytest.approx(dict(models[1].terms()), abs=1e-6)


@pytest.mark.parametrize("labels", [[5.0], [0.0, 100.0], [-300.0, 0.0, 500.0, 9000.0]])
def test_robust_fit_handles_underdetermined_slopes(spark, labels):
    fit = fit_huber(
        make_numeric_df(spark, *((y, 3.0, 0.0) for y in labels)), NUMERIC_FEATURES
    )
    abs_errors = np.abs(np.array(labels) - np.median(labels))
    assert fit.mean_loss == pytest.approx(mean_huber_loss(abs_errors))


def test_airport_gain_matches_row_level_bootstrap(spark, data_dir):
    (actual,) = evaluation.airport_gain_bootstrap(spark, data_dir).collect()
    complete_rows = brute_force.complete(
        brute_force.read_labelled_flights(data_dir), AIRPORT_FEATURES
    )
    models = [
        brute_force.fit(complete_rows[complete_rows.outer < 70], f)
        for f in (NUMERIC_FEATURES, AIRPORT_FEATURES)
    ]
    scorable = brute_force.filter_scorable(
        complete_rows[complete_rows.outer >= 70], AIRPORT_FEATURES, models[1].codes
    )
    assert actual[:3] == pytest.approx(
        (len(scorable), *(m.rmse(scorable) for m in models)), rel=1e-9
    )

    sample_indices = np.random.default_rng(0).integers(
        len(scorable), size=(4000, len(scorable))
    )
    numeric_rmse, airport_rmse = (
        np.sqrt((m.errors(scorable) ** 2)[sample_indices].mean(axis=1)) for m in models
    )
    low, high = np.percentile(numeric_rmse - airport_rmse, [2.5, 97.5])
    assert actual[3:] == pytest.approx((low, high), abs=0.1 * (high - low))


def test_unpenalised_fit_recovers_exact_coefficients(spark):
    features = [(0.0, 10.0), (10.0, 20.0), (-5.0, 8.0), (30.0, 12.0)]
    exact_rows = [(x + 0.5 * t - 10, x, t) for x, t in features]
    invalid_rows = [
        (7.0, 9.0, None),
        (None, 1.0, 1.0),
        (math.nan, 1.0, 1.0),
        (1.0, math.inf, 1.0),
    ]
    model = LinearLearner(strength=0).fit(
        make_numeric_df(spark, *exact_rows, *invalid_rows), NUMERIC_FEATURES
    )
    assert dict(model.terms()) == pytest.approx(
        {"intercept": -10, "dep_delay": 1, "taxi_out": 0.5}
    )


@pytest.mark.parametrize("penalty", ["ridge", "lasso"])
def test_constant_feature_or_label_gives_zero_slope(spark, penalty):
    learner = LinearLearner(penalty=penalty)
    model = learner.fit(
        make_numeric_df(spark, *((x / 2, x / 3, 0.1) for x in range(9))),
        NUMERIC_FEATURES,
    )
    assert model.slopes["taxi_out"] == 0 < model.slopes["dep_delay"]
    model = learner.fit(
        make_numeric_df(spark, *((0.1, float(x), -x / 3) for x in range(9))),
        NUMERIC_FEATURES,
    )
    assert dict(model.terms()) == pytest.approx(
        {"intercept": 0.1, "dep_delay": 0, "taxi_out": 0}
    )


def test_free_constants_minimises_objective_across_param_grid(
    spark, awkward_dir, train
):
    train_df = inputs.load_train_set(spark, awkward_dir).withColumn("taxi_out", lit(15))
    fitter = LinearFitter(train_df, NUMERIC_FEATURES)
    complete_rows = train.dropna(subset="dep_delay")
    x = complete_rows.dep_delay.to_numpy()
    y = complete_rows.arr_delay.to_numpy()
    covariance = np.cov(x, y, bias=True)[0, 1]
    for learner in PARAM_GRID:
        slope = (covariance - learner.strength * x.std()) / x.var()
        if learner.penalty == "ridge":
            slope = covariance / x.var() / (1 + learner.strength / y.std())
        intercept = y.mean() - slope * x.mean()
        expected = (
            [intercept, slope, 0]
            if learner.fit_intercept
            else [0, slope, intercept / 15]
        )
        model = fitter.fit(replace(learner, free_constants=True))
        assert [value for _, value in model.terms()] == pytest.approx(
            expected, abs=1e-8
        )


def test_saved_model_preserves_coefficients_and_category_order(
    spark, awkward_dir, tmp_path
):
    model = LinearLearner().fit(
        inputs.load_train_set(spark, awkward_dir), AIRPORT_FEATURES
    )
    store = ModelStore(spark, str(tmp_path))
    store.save(model)
    assert store.load().terms() == model.terms()
    index_rows = (
        preparation.airport_index(spark, awkward_dir).orderBy("code_index").collect()
    )
    for role, effects in store.load().effects.items():
        assert list(effects) == [row.code for row in index_rows if row.role == role]


def test_reports_handle_empty_input(spark, empty_dir):
    grid_results = linear.linear_grid_search(spark, empty_dir).collect()
    assert [row[4:] for row in grid_results] == [(0, None, False)] * 8
    cv_results = linear.linear_cross_validation(spark, empty_dir).collect()
    assert [row[4:] for row in cv_results] == [(None, None, False)] * 8
    assert linear.wide_linear_model(spark, empty_dir).collect() == [
        (2, 0, None, 0, None)
    ]
    assert linear.robust_linear_fit(spark, empty_dir).collect() == [
        (0, *[None] * 4, 0, None, None)
    ]
    assert {row[1:] for row in linear.learning_curve(spark, empty_dir).collect()} == {
        (0, None) * 2
    }
    assert {row.effect for row in linear.lasso_path(spark, empty_dir).collect()} == {
        None
    }
    assert {
        row.rmse for row in linear.forward_selection(spark, empty_dir).collect()
    } == {None}
    assert {
        row.coefficient for row in linear.airport_effects(spark, empty_dir).collect()
    } == {None}
    assert {
        row.n for row in experiments.compare_feature_sets(spark, empty_dir).collect()
    } == {0}
    assert linear.monthly_backtest_airports(spark, empty_dir).collect() == []
    assert experiments.files_to_model_job(spark, empty_dir).collect() == []
    assert evaluation.airport_gain_bootstrap(spark, empty_dir).collect() == [
        (0, *[None] * 4)
    ]


@pytest.mark.parametrize("leak", ["arr_delay", "air_time", "late_aircraft_delay"])
def test_rejects_features_with_target_leakage(leak):
    with pytest.raises(ValueError, match=leak):
        NUMERIC_FEATURES.plus((leak,))
