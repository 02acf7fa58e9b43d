"""Ridge and lasso regression with numeric and categorical features."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
from pyspark.ml import Model
from pyspark.ml.param import Param, Params
from pyspark.ml.regression import LinearRegression
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit

from gatecast.functions.metrics import metrics
from gatecast.functions.numbers import finite_or_null
from gatecast.models.encoding import FEATURES_COL
from gatecast.models.features import Features
from gatecast.models.moments import MAX_SUMS, Moments, compute_moments
from gatecast.models.solvers import MAX_STEPS, solve_penalised_least_squares
from gatecast.operators.frames import with_columns_no_pushdown, create_local_df

PENALTIES = ("ridge", "lasso")

# Guards against catastrophic cancellation: an MSE computed from moments is only trusted if it is
# at least this fraction of the squared terms that cancel in it.
_LEAST_REMAINDER = 1e-6


class LinearModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Linear model with an intercept, a slope per numeric column and an effect per known category.

    ``transform`` adds ``prediction`` and drops rows with a missing feature or unseen category.
    Categories are stored in index order. All coefficients are None after fitting on empty input.
    With ``optional_codes``, a null or unseen category contributes 0 and no rows are dropped.
    """

    coefficients = Param(
        Params._dummy(), "coefficients", "the intercept, slopes and effects"
    )

    @classmethod
    def of(
        cls,
        intercept: float | None,
        slopes: Mapping[str, float | None],
        effects: Mapping[str, Mapping[str, float | None]] | None = None,
        optional_codes: bool = False,
    ) -> "LinearModel":
        model = cls()
        values = {"intercept": intercept, "slopes": slopes, "effects": effects or {}}
        model.set(model.coefficients, values | {"optional_codes": optional_codes})
        return model

    @property
    def intercept(self) -> float | None:
        return self.getOrDefault("coefficients")["intercept"]

    @property
    def slopes(self) -> dict[str, float | None]:
        return self.getOrDefault("coefficients")["slopes"]

    @property
    def effects(self) -> dict[str, dict[str, float | None]]:
        return self.getOrDefault("coefficients")["effects"]

    @property
    def optional_codes(self) -> bool:
        return self.getOrDefault("coefficients").get("optional_codes", False)

    def terms(self) -> list[tuple[str, float | None]]:
        """Return all coefficients by name: ``intercept``, numeric columns, ``<column>=<code>``."""
        indicators = [
            (f"{column}={code}", effect)
            for column, effects in self.effects.items()
            for code, effect in effects.items()
        ]
        return [("intercept", self.intercept), *self.slopes.items(), *indicators]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = predict(dataset, {"prediction": self})
        return (
            scored_df
            if self.optional_codes
            else scored_df.filter(col("prediction").isNotNull())
        )


def predict(
    rows: DataFrame,
    models: Mapping[str, LinearModel],
    unknown_effect: float | None = None,
) -> DataFrame:
    """Add a prediction column per model, keeping all rows. Rows it cannot score get null.

    The models share one join per categorical column. The lookup table is safe to broadcast because
    a model's category count is bounded by the ``max_sums`` limit it was fitted with.
    """
    predictions = {
        name: sum(
            (col(column) * lit(slope) for column, slope in model.slopes.items()),
            lit(model.intercept).cast("double"),
        )
        for name, model in models.items()
    }
    scored_df = rows
    for column in dict.fromkeys(
        column for model in models.values() for column in model.effects
    ):
        model_effects = {
            name: m.effects[column] for name, m in models.items() if column in m.effects
        }
        codes = dict.fromkeys(
            code for effects in model_effects.values() for code in effects
        )
        lookup_df = create_local_df(
            rows.sparkSession,
            (
                [code, *(effects.get(code) for effects in model_effects.values())]
                for code in codes
            ),
            ", ".join(
                [
                    "_code string",
                    *(f"`_{column}_{name}` double" for name in model_effects),
                ]
            ),
        )
        join_condition = col(column).cast("string") == col("_code")
        scored_df = scored_df.join(broadcast(lookup_df), join_condition, "left").drop(
            "_code"
        )
        for name in model_effects:
            default_effect = 0.0 if models[name].optional_codes else unknown_effect
            predictions[name] += coalesce(f"_{column}_{name}", lit(default_effect))
    scored_df = with_columns_no_pushdown(scored_df, predictions)
    input_cols = [column for column in rows.columns if column not in models]
    return scored_df.select(
        *input_cols, *(finite_or_null(col(name)).alias(name) for name in models)
    )


@dataclass(frozen=True)
class LinearLearner:
    """Least squares with a penalty on the standardised slopes ``sd_j * b_j``, as in MLlib.

    Ridge minimises ``MSE + strength * sum((sd_j * b_j)^2) / sd_label`` and lasso
    ``MSE + 2 * strength * sum(|sd_j * b_j|)``. Fitting raises an error if it needs more than
    ``max_steps`` iterations or ``max_sums`` aggregate rows.

    A constant feature gets a slope of 0. However, it is not penalised, so without an intercept the
    exact optimum uses it as one. ``free_constants`` enables this for the first non-zero constant.
    """

    strength: float = 0.1
    fit_intercept: bool = True
    penalty: str = "ridge"
    free_constants: bool = False
    max_steps: int = field(default=MAX_STEPS, repr=False)
    max_sums: int = field(default=MAX_SUMS, repr=False)

    def __post_init__(self):
        if self.penalty not in PENALTIES or self.strength < 0:
            raise ValueError(
                f"Needs a strength of 0 or more and a penalty in {PENALTIES}: {self}"
            )

    def fit(self, rows: DataFrame, features: Features) -> LinearModel:
        return LinearFitter(rows, features, max_sums=self.max_sums).fit(self)

    def solve(self, moments: Moments) -> LinearModel:
        """Fit a model from precomputed ``moments``."""
        if not moments.n:
            return build_linear_model(moments, None, [None] * len(moments.terms))
        constant_indices = np.flatnonzero(
            (moments.deviations()[1:] == 0) & (moments.mean[1:] != 0)
        )
        implicit_intercept = (
            self.free_constants and not self.fit_intercept and len(constant_indices) > 0
        )
        intercept, slopes = solve_penalised_least_squares(
            moments,
            self.strength,
            self.penalty,
            self.fit_intercept or implicit_intercept,
            self.max_steps,
        )
        if implicit_intercept:
            intercept, slopes[constant_indices[0]] = (
                0.0,
                intercept / moments.mean[1 + constant_indices[0]],
            )
        return build_linear_model(moments, intercept, slopes.tolist())

    def estimator(self, label_col: str) -> LinearRegression:
        """Return the MLlib estimator with the same objective."""
        return LinearRegression(
            featuresCol=FEATURES_COL,
            labelCol=label_col,
            regParam=self.strength,
            fitIntercept=self.fit_intercept,
            elasticNetParam=1.0 if self.penalty == "lasso" else 0.0,
        )


class ErrorMetrics(NamedTuple):
    """A model's RMSE over ``n`` rows. ``rmse`` is None for empty input or an unfitted model."""

    n: int
    rmse: float | None


class LinearFitter:
    """Fits and evaluates linear models on any union of partitions, computing moments only once.

    ``part`` assigns each row to a logical partition, such as a cross-validation fold.
    """

    def __init__(
        self,
        rows: DataFrame,
        features: Features,
        part: Column | None = None,
        max_sums: int = MAX_SUMS,
    ):
        self.rows = rows
        self.features = features
        self.part = lit(0) if part is None else part
        self.moments = compute_moments(rows, features, self.part, max_sums)

    def fit(
        self,
        learner: LinearLearner,
        partitions: Sequence | None = None,
        features: Features | None = None,
    ) -> LinearModel:
        """Fit on the complete rows of ``partitions``, optionally using a subset of the features."""
        return learner.solve(
            self.moments.total(partitions).only(features or self.features)
        )

    def error(
        self, model: LinearModel, partitions: Sequence | None = None
    ) -> ErrorMetrics:
        """Compute the RMSE on the complete rows of ``partitions``. Unseen categories contribute 0.

        Falls back to scoring the rows if extreme values make the moment-based result imprecise.
        """
        moments = self.moments.total(partitions)
        if not moments.n or model.intercept is None:
            return ErrorMetrics(moments.n, None)
        weights = compute_residual_weights(model, moments)
        bias = weights @ moments.mean - model.intercept
        mse = weights @ moments.covariance()(weights) + bias**2
        if mse >= _LEAST_REMAINDER * np.sum((weights * moments.deviations()) ** 2):
            return ErrorMetrics(moments.n, float(np.sqrt(mse)))
        eval_df = (
            self.rows
            if partitions is None
            else self.rows.filter(self.part.isin(*partitions))
        )
        scored_df = predict(
            eval_df.filter(self.features.complete()), {"prediction": model}, 0.0
        )
        return ErrorMetrics(
            moments.n, scored_df.agg(*metrics(["rmse"], self.features.label)).first()[0]
        )


def build_linear_model(
    moments: Moments, intercept: float | None, coefficients: Sequence[float | None]
) -> LinearModel:
    """Build a model from one coefficient per term of ``moments``, omitting unseen categories."""
    slopes = {}
    effects = {column: {} for column in moments.features.categorical}
    frequency_order = np.argsort(-moments.seen[1:], kind="stable")
    for index in frequency_order:
        column, code = moments.terms[index]
        if code is None:
            slopes[column] = coefficients[index]
        elif moments.seen[1 + index]:
            effects[column][code] = coefficients[index]
    return LinearModel.of(intercept, slopes, effects, moments.features.optional_codes)


def compute_residual_weights(model: LinearModel, moments: Moments) -> np.ndarray:
    """Return weights that map a row's label and terms to its residual, ignoring the intercept."""
    slopes, effects = model.slopes, model.effects
    coefficients = (
        slopes.get(column) if code is None else effects.get(column, {}).get(code)
        for column, code in moments.terms
    )
    return np.array([1.0, *(-(value or 0.0) for value in coefficients)])
