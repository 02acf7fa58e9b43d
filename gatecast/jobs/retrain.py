"""Retrain models when the flight table changes and promote the best one for serving."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, isnotnull, lit, when

from gatecast.dictionary import LABEL_COLUMN
from gatecast.jobs.experiment import STANDARD_CONFIGS, ExperimentConfig
from gatecast.jobs.revisions import FlightStore
from gatecast.jobs.study import Study
from gatecast.models.tuning import argmin_error
from gatecast.operators.evaluation import score
from gatecast.operators.frames import all_of, create_local_df
from gatecast.operators.split import assign_buckets, is_fit_row, is_train_row
from gatecast.session import concurrently
from gatecast.storage.shared import scratch
from gatecast.storage.tables import Table

_DECISIONS_DDL = (
    "cycle int, data_version string, config string, model_cycle int, model_data_version string, "
    "validation_rmse double, n bigint, coverage double, rmse double, mae double, "
    "promoted boolean, serving boolean"
)

# Percentage of the holdout set used for model selection. The rest is only used for test metrics.
VALIDATION_PERCENT = 50


class HoldoutErrors(NamedTuple):
    """Error metrics over all holdout flights. ``n`` counts the test flights the model can score."""

    validation_rmse: float | None
    n: int
    coverage: float | None
    rmse: float | None
    mae: float | None


class ModelCandidate(NamedTuple):
    """A saved model, identified by its configuration, training cycle and data version."""

    config: str
    cycle: int
    data_version: str


class ModelRegistry:
    """Registry of the models trained from a flight store and their promotion decisions.

    Each cycle trains all configurations on one version of the store, compares them with the
    serving model on the same validation set, and reports their errors on a separate test set.
    Split assignment is stable, so no model has been trained on either set. Flights that a model
    cannot score fall back to the mean delay as their prediction, which penalizes low coverage.

    The promotion decision is a single commit, and the previous model keeps serving until then. An
    interrupted cycle resumes with its unfinished configurations.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.decisions = Table(spark, f"{path}/decisions")

    def retrain(
        self,
        store: FlightStore,
        configs: Sequence[ExperimentConfig] = STANDARD_CONFIGS,
        min_gain: float = 0.0,
    ) -> bool:
        """Run a cycle if the store has changed and has training data; return whether it ran.

        A new model is promoted only if it lowers the validation RMSE by more than ``min_gain``.
        """
        version = store.version()
        last_decision = self._last_decision()
        if last_decision and last_decision[0].data_version == version:
            return False
        cycle = last_decision[0].cycle + 1 if last_decision else 1
        rows = assign_buckets(store.read())
        results = self._study(version).run(rows, configs).collect()

        usable_configs = {result.config for result in results if result.n}
        challengers = [
            ModelCandidate(c.name, cycle, version)
            for c in configs
            if c.name in usable_configs
        ]
        champion = _get_serving_model(last_decision)
        candidates = [champion, *challengers] if champion else challengers
        if not candidates:
            return False
        common_features = set.intersection(
            *(set(config.features.numeric) for config in configs)
        )
        errors = self._errors(
            candidates,
            rows.filter(all_of(map(isnotnull, [LABEL_COLUMN, *common_features]))),
        )

        rmses = [error.validation_rmse for error in errors]
        best_index = argmin_error(rmses)
        keep_champion = champion and (
            best_index is None or rmses[0] - rmses[best_index] <= min_gain
        )
        winner = champion if keep_champion else candidates[best_index or 0]
        decision_rows = [
            (
                cycle,
                version,
                *candidate,
                *error,
                candidate == winner != champion,
                candidate == winner,
            )
            for candidate, error in zip(candidates, errors, strict=True)
        ]
        self.decisions.append(
            create_local_df(self.spark, decision_rows, _DECISIONS_DDL).coalesce(1)
        )
        return True

    def serving_model(self) -> Transformer:
        champion = _get_serving_model(self._last_decision())
        if champion is None:
            raise FileNotFoundError(f"No model has been promoted at {self.path}")
        return self._load(champion)

    def history(self) -> DataFrame:
        """Return one row per ``cycle`` and candidate; ``model_cycle`` is its training cycle."""
        exists = self.decisions.exists()
        decisions = (
            self.decisions.read()
            if exists
            else create_local_df(self.spark, [], _DECISIONS_DDL)
        )
        return decisions.drop("data_version", "model_data_version")

    def _study(self, data_version: str) -> Study:
        return Study(
            self.spark, f"{self.path}/versions/{data_version}", keep_models=True
        )

    def _load(self, candidate: ModelCandidate) -> Transformer:
        return self._study(candidate.data_version).models(candidate.config).load()

    def _last_decision(self) -> list[Row]:
        parts = self.decisions.log.current()
        return self.decisions.scan(parts[-1:]).collect() if parts else []

    def _errors(
        self, candidates: Sequence[ModelCandidate], rows: DataFrame
    ) -> list[HoldoutErrors]:
        """Evaluate the candidates, materializing the holdout set to avoid recomputing it."""
        (mean,) = (
            rows.filter(is_train_row())
            .agg(coalesce(avg(LABEL_COLUMN), lit(0.0)))
            .first()
        )
        with scratch(self.spark) as materializer:
            return self._errors_on(
                materializer(rows.filter(~is_train_row())), candidates, mean
            )

    def _errors_on(
        self, holdout_df: DataFrame, candidates: Sequence[ModelCandidate], mean: float
    ) -> list[HoldoutErrors]:
        """Sum the mean baseline's holdout errors, then adjust for the rows each model scores."""
        is_validation = is_fit_row(VALIDATION_PERCENT)

        def build_error_sums(prediction: Column) -> list[Column]:
            error = prediction - col(LABEL_COLUMN)
            test_values = (lit(1), error * error, F.abs(error))
            terms = [(is_validation, lit(1)), (is_validation, error * error)]
            terms += [(~is_validation, value) for value in test_values]
            return [coalesce(F.sum(when(*term)), lit(0.0)) for term in terms]

        baseline_totals = np.array(holdout_df.agg(*build_error_sums(lit(mean))).first())

        def evaluate_candidate(candidate: ModelCandidate) -> HoldoutErrors:
            scored_df = score(self._load(candidate), holdout_df, LABEL_COLUMN)
            agg_exprs = array(*build_error_sums(col("prediction"))), array(
                *build_error_sums(lit(mean))
            )
            model_sums, baseline_sums = map(np.array, scored_df.agg(*agg_exprs).first())
            n_valid, valid_sse, n_test, test_sse, test_abs_error = (
                baseline_totals - baseline_sums + model_sums
            ).tolist()
            validation_rmse = (
                math.sqrt(max(valid_sse, 0) / n_valid) if n_valid else None
            )
            if not n_test:
                return HoldoutErrors(validation_rmse, 0, None, None, None)
            n_scored = int(model_sums[2])
            rmse = math.sqrt(max(test_sse, 0) / n_test)
            return HoldoutErrors(
                validation_rmse,
                n_scored,
                n_scored / n_test,
                rmse,
                test_abs_error / n_test,
            )

        return concurrently(self.spark, evaluate_candidate, candidates)


def _get_serving_model(decision_rows: Sequence[Row]) -> ModelCandidate | None:
    for row in decision_rows:
        if row.serving:
            return ModelCandidate(row.config, row.model_cycle, row.model_data_version)
    return None
