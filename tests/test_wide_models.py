"""Check that wide fits reach the optimum at any feature count, on the driver or the executors."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest

from gatecast.models.features import NUMERIC_FEATURES, Features
from gatecast.models.linear import LinearLearner
from gatecast.models.wide import fit_wide
from gatecast.operators.frames import RowLimitExceededError
from gatecast.plans import inputs
from tests import brute_force


def test_high_cardinality_fit_converges_with_bounded_memory(spark):
    rng = np.random.default_rng(0)
    n = 100_000
    cardinalities = {"origin": 10_000, "dest": 10_000}
    codes = {
        c: rng.permutation(n) % size
        for c, size in (cardinalities | {"tail_num": 9000}).items()
    }
    codes["tail_num"][: n // 3] = 0
    delay = rng.normal(9, 30, n)
    label = (
        delay
        + sum(column_codes % 7 for column_codes in codes.values())
        + rng.normal(0, 5, n)
    )
    train_pdf = pd.DataFrame(codes).astype(str).assign(arr_delay=label, dep_delay=delay)
    train_df = spark.createDataFrame(train_pdf)

    tracemalloc.start()
    model = fit_wide(
        train_df, Features(("dep_delay",), tuple(cardinalities)), "tail_num"
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert model.n_features > 28_000 and peak_bytes < 200e6 < 8 * 20_000**2

    effects = model.narrow.effects | {"tail_num": dict(model.effects.collect())}
    slope = model.narrow.slopes["dep_delay"]
    l2_penalty = 0.1 / label.std()
    residuals = label - model.narrow.intercept - slope * delay
    residuals -= sum(
        train_pdf[column].map(column_effects)
        for column, column_effects in effects.items()
    )
    assert residuals.mean() == pytest.approx(0, abs=1e-9)
    assert np.mean(residuals * delay) / (l2_penalty * delay.var()) == pytest.approx(
        slope, abs=1e-6
    )
    for column, column_effects in effects.items():
        frequency = train_pdf[column].value_counts(normalize=True)
        expected_effects = (
            residuals.groupby(train_pdf[column]).sum()
            / n
            / (l2_penalty * frequency * (1 - frequency))
        )
        assert (expected_effects - pd.Series(column_effects)).abs().max(
            skipna=False
        ) < 1e-5


def test_distributed_fit_matches_dense_fit(spark, awkward_dir):
    flights = brute_force.read_labelled_flights(awkward_dir)
    features = NUMERIC_FEATURES.plus((), ("tail_num",))
    complete_rows = brute_force.complete(flights[flights.outer < 70], features)
    expected = brute_force.fit(complete_rows, features)
    model = fit_wide(
        inputs.load_train_set(spark, awkward_dir),
        NUMERIC_FEATURES,
        "tail_num",
        local_entries=0,
    )
    effects = {f"tail_num={code}": effect for code, effect in model.effects.collect()}
    assert dict(model.narrow.terms()) | effects == pytest.approx(
        expected.terms(), abs=1e-8
    )


def test_fit_wide_enforces_learner_row_limit_and_requires_ridge(spark, awkward_dir):
    train_df = inputs.load_train_set(spark, awkward_dir)
    with pytest.raises(RowLimitExceededError):
        fit_wide(train_df, NUMERIC_FEATURES, "tail_num", LinearLearner(max_sums=2))
    with pytest.raises(ValueError, match="ridge"):
        fit_wide(train_df, NUMERIC_FEATURES, "tail_num", LinearLearner(penalty="lasso"))
