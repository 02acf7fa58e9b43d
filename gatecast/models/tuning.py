"""Hyperparameter tuning and feature selection for linear models, using only training rows.

Input rows come from ``operators.split``, whose tuning bucket determines the validation set.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import product
from statistics import fmean, stdev
from typing import NamedTuple

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from gatecast.functions.metrics import metrics
from gatecast.models.features import Features
from gatecast.models.linear import (
    PENALTIES,
    ErrorMetrics,
    LinearLearner,
    LinearFitter,
    LinearModel,
    predict,
)
from gatecast.operators.split import (
    SPLIT_BUCKET,
    TRAIN_PERCENT,
    TUNING_BUCKET,
    is_fit_row,
)

# Eight candidates: regularization strength x intercept (on or off) x penalty (ridge or lasso).
PARAM_GRID = tuple(
    LinearLearner(*params) for params in product((0.1, 0.01), (True, False), PENALTIES)
)

_FIT, _VALIDATE = [True], [False]


def argmin_error(errors: Iterable[float | None]) -> int | None:
    """Return the index of the lowest error (the first on ties), or None if none is defined."""
    valid_errors = [
        (error, index) for index, error in enumerate(errors) if error is not None
    ]
    return min(valid_errors)[1] if valid_errors else None


class GridSearchResult(NamedTuple):
    """Each candidate's validation error, the best candidate's index, and the refitted model."""

    errors: list[ErrorMetrics]
    best: int | None
    model: Transformer


def grid_search(
    train_df: DataFrame, features: Features, grid: Sequence[LinearLearner] = PARAM_GRID
) -> GridSearchResult:
    """Fit and validate each candidate and refit the best on all rows, falling back to the first."""
    fitter = LinearFitter(train_df, features, is_fit_row(), grid[0].max_sums)
    candidates = [fitter.fit(learner, _FIT) for learner in grid]
    if features.categorical:
        # Skip validation rows with categories unseen during fitting, as happens at test time.
        errors = _evaluate_models(train_df.filter(~is_fit_row()), candidates, features)
    else:
        errors = [fitter.error(model, _VALIDATE) for model in candidates]
    best_index = argmin_error(error.rmse for error in errors)
    return GridSearchResult(errors, best_index, fitter.fit(grid[best_index or 0]))


@dataclass(frozen=True)
class TunedLinearLearner:
    """A linear learner whose hyperparameters are selected by grid search."""

    grid: tuple[LinearLearner, ...] = PARAM_GRID

    def fit(self, df: DataFrame, features: Features) -> Transformer:
        return grid_search(df, features, self.grid).model


def cross_validate(
    train_df: DataFrame,
    features: Features,
    grid: Sequence[LinearLearner] = PARAM_GRID,
    num_folds: int = 5,
) -> list[tuple[float | None, float | None]]:
    """Return the mean and sample standard deviation of each candidate's held-out RMSE."""
    fitter = LinearFitter(
        train_df, features, col(TUNING_BUCKET) % num_folds, grid[0].max_sums
    )

    def compute_fold_rmse(learner: LinearLearner, fold: int) -> float | None:
        model = fitter.fit(
            learner, [other for other in range(num_folds) if other != fold]
        )
        return fitter.error(model, [fold]).rmse

    errors = (
        [compute_fold_rmse(learner, fold) for fold in range(num_folds)]
        for learner in grid
    )
    return [
        (None, None) if None in rmses else (fmean(rmses), stdev(rmses))
        for rmses in errors
    ]


def forward_selection(
    train_df: DataFrame,
    candidates: Features,
    max_steps: int,
    learner: LinearLearner = LinearLearner(),
) -> list[tuple[str, float | None]]:
    """Greedily add the numeric candidate with the lowest validation RMSE, up to ``max_steps``."""
    fitter = LinearFitter(train_df, candidates, is_fit_row(), learner.max_sums)
    selected, remaining, path = (
        replace(candidates, numeric=()),
        list(candidates.numeric),
        [],
    )
    for _ in range(min(max_steps, len(remaining))):
        models = (
            fitter.fit(learner, _FIT, selected.plus((column,))) for column in remaining
        )
        errors = [fitter.error(model, _VALIDATE).rmse for model in models]
        best_index = argmin_error(errors) or 0
        path.append((remaining[best_index], errors[best_index]))
        selected = selected.plus((remaining.pop(best_index),))
    return path


def lasso_path(
    train_df: DataFrame,
    candidates: Features,
    strengths: Sequence[float],
    learner: LinearLearner = LinearLearner(penalty="lasso"),
) -> list[dict[str, float | None]]:
    """Return the lasso coefficients for each regularization strength.

    Coefficients are in label units per standard deviation of the feature.
    """
    fitter = LinearFitter(train_df, candidates, max_sums=learner.max_sums)
    moments = fitter.moments.total()
    if not moments.n:
        return [dict.fromkeys(candidates.numeric) for _ in strengths]
    stddevs = dict(
        zip(candidates.numeric, moments.deviations()[1:].tolist(), strict=False)
    )
    models = (fitter.fit(replace(learner, strength=strength)) for strength in strengths)
    return [
        {column: stddevs[column] * coef for column, coef in model.slopes.items()}
        for model in models
    ]


def learning_curve(
    df: DataFrame,
    features: Features,
    percentages: Sequence[int],
    learner: LinearLearner = LinearLearner(),
) -> list[tuple[ErrorMetrics, ErrorMetrics]]:
    """Return the training and test error after training on each percentage of all rows.

    The training sets are nested. Every model is evaluated on the full test set, where unseen
    categories contribute zero to the prediction.
    """
    if max(percentages) > TRAIN_PERCENT:
        raise ValueError(f"Only {TRAIN_PERCENT}% of the rows are training rows.")
    edges = sorted({*percentages, TRAIN_PERCENT})
    bin_index = sum((col(SPLIT_BUCKET) >= edge).cast("int") for edge in edges)
    fitter = LinearFitter(
        df.filter(features.complete()), features, bin_index, learner.max_sums
    )
    curve = []
    for percentage in percentages:
        train_bins = range(edges.index(percentage) + 1)
        model = fitter.fit(learner, train_bins)
        curve.append(
            (fitter.error(model, train_bins), fitter.error(model, [len(edges)]))
        )
    return curve


def _evaluate_models(
    df: DataFrame, models: Sequence[LinearModel], features: Features
) -> list[ErrorMetrics]:
    models_by_name = {f"candidate_{index}": model for index, model in enumerate(models)}
    scored_df = predict(df.filter(features.labelled()), models_by_name)
    metric_cols = (
        struct(*metrics(["n", "rmse"], features.label, name)) for name in models_by_name
    )
    return [ErrorMetrics(*values) for values in scored_df.agg(*metric_cols).first()]
