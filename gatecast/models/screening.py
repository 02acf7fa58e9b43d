"""Feature selection as a training step, so that held-out rows cannot leak into the selection."""

from dataclasses import dataclass, replace

from pyspark.ml import Transformer
from pyspark.sql import DataFrame

from gatecast.models.extras import WideLinearLearner
from gatecast.models.features import Features
from gatecast.models.linear import LinearLearner
from gatecast.models.trees import TreeLearner
from gatecast.models.tuning import TunedLinearLearner
from gatecast.operators.correlation import (
    REDUNDANCY_THRESHOLD,
    WEAK_THRESHOLD,
    screen_features,
)


@dataclass(frozen=True)
class FeatureSelectionLearner:
    """Fits ``learner`` on the features selected by ``screen_features``, at the cost of one scan.

    Of two redundant numeric features, the first listed is kept. With ``weak=0``, only constant and
    redundant features are dropped, along with numeric features that have no correlation with the
    label. If nothing is selected, for example on empty input, all features are kept.
    """

    learner: LinearLearner | TunedLinearLearner | WideLinearLearner | TreeLearner = (
        LinearLearner()
    )
    redundant: float = REDUNDANCY_THRESHOLD
    weak: float = WEAK_THRESHOLD

    def select(self, df: DataFrame, features: Features) -> Features:
        """Select the training features. Each pair is evaluated on all rows where both are present."""
        candidates = features.numeric, features.categorical
        screening_df = screen_features(
            df, features.label, *candidates, self.redundant, self.weak
        )
        selected = {
            row.column_name for row in screening_df.collect() if row.verdict == "kept"
        }
        numeric, categorical = (
            tuple(name for name in columns if name in selected)
            for columns in candidates
        )
        return (
            replace(features, numeric=numeric, categorical=categorical)
            if selected
            else features
        )

    def fit(self, df: DataFrame, features: Features) -> Transformer:
        return self.learner.fit(df, self.select(df, features))
