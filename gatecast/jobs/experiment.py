"""Train one model configuration and evaluate it on the holdout set."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.sql import DataFrame, Row

from gatecast.models.encoding import build_feature_stages, fit_vocabularies
from gatecast.models.extras import WideLinearLearner
from gatecast.models.features import AIRPORT_FEATURES, NUMERIC_FEATURES, Features
from gatecast.models.linear import LinearLearner
from gatecast.models.screening import FeatureSelectionLearner
from gatecast.models.trees import (
    GradientBoostingLearner,
    RandomForestLearner,
    TreeLearner,
)
from gatecast.models.tuning import TunedLinearLearner
from gatecast.operators.evaluation import regression_metrics, score
from gatecast.operators.split import is_train_row

TECHNIQUES = {
    1: ("linear", TunedLinearLearner()),
    2: ("forest", RandomForestLearner()),
    3: ("boosted", GradientBoostingLearner()),
}


@dataclass(frozen=True)
class ExperimentConfig:
    """A learner and its feature set, with a name for use in reports."""

    name: str
    learner: (
        LinearLearner
        | TunedLinearLearner
        | WideLinearLearner
        | FeatureSelectionLearner
        | TreeLearner
    )
    features: Features

    @property
    def columns(self) -> tuple[str, ...]:
        """The label and all other columns that the learner reads."""
        learner = (
            self.learner.learner
            if isinstance(self.learner, FeatureSelectionLearner)
            else self.learner
        )
        extra_cols = learner.extras if isinstance(learner, WideLinearLearner) else ()
        return (self.features.label, *self.features.columns, *extra_cols)

    @property
    def settings(self) -> str:
        return f"{self.learner!r} on {self.features!r}"


class ExperimentResult(NamedTuple):
    model: Transformer
    metrics: Row


def get_standard_config(technique: int, use_airports: bool) -> ExperimentConfig:
    """Return one of the six standard configurations."""
    if isinstance(technique, bool) or technique not in TECHNIQUES:
        choices = ", ".join(
            f"{number} ({name})" for number, (name, _) in TECHNIQUES.items()
        )
        raise ValueError(f"The technique must be one of {choices}, not {technique!r}.")
    name, learner = TECHNIQUES[technique]
    if use_airports:
        return ExperimentConfig(f"{name}_airports", learner, AIRPORT_FEATURES)
    return ExperimentConfig(f"{name}_numeric", learner, NUMERIC_FEATURES)


STANDARD_CONFIGS = tuple(
    get_standard_config(t, use_airports)
    for t in TECHNIQUES
    for use_airports in (False, True)
)


def run_experiment(
    bucketed_df: DataFrame, config: ExperimentConfig
) -> ExperimentResult:
    """Fit on the training rows and evaluate on the test rows that the model can score."""
    model = config.learner.fit(bucketed_df.filter(is_train_row()), config.features)
    return ExperimentResult(
        model, compute_holdout_metrics(model, bucketed_df, config.features)
    )


def compute_holdout_metrics(
    model: Transformer, bucketed_df: DataFrame, features: Features
) -> Row:
    test_df = bucketed_df.filter(~is_train_row() & features.complete())
    return regression_metrics(score(model, test_df, features.label)).first()


def fit_mllib_pipeline(
    train_df: DataFrame, features: Features, learner: LinearLearner | TreeLearner
) -> PipelineModel:
    """Fit indexers, encoder, assembler and regressor on row-level data, using only built-in MLlib stages.

    ``learner.fit`` is faster, but this model can also be loaded from Scala without this package.
    """
    stages = build_feature_stages(features, fit_vocabularies(train_df, features))
    pipeline = Pipeline(stages=[*stages, learner.estimator(features.label)])
    return pipeline.fit(train_df.filter(features.complete()))
