"""Streaming inference on flights as they take off."""

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gatecast.dictionary import KEY_COLUMN
from gatecast.models.features import NUMERIC_FEATURES
from gatecast.models.linear import LinearLearner
from gatecast.storage.models import ModelStore
from gatecast.streaming.base import AppendJob, deduplicate_messages


def load_or_fit_model(flights_df: DataFrame, path: str) -> Transformer:
    """Load the numeric linear model for the job at ``path``, or fit it on history on the first run."""
    store = ModelStore(flights_df.sparkSession, f"{path}/model")
    return store.load_or_fit(lambda: LinearLearner().fit(flights_df, NUMERIC_FEATURES))


class ScoreDepartures(AppendJob):
    """Appends one prediction for each flight that the model can score."""

    def start(self, departures_df: DataFrame, model: Transformer) -> StreamingQuery:
        predictions_df = model.transform(departures_df).select(
            KEY_COLUMN, "takeoff_ts", "origin", "prediction"
        )
        return self._start(deduplicate_messages(predictions_df))
