"""Incremental pipeline that ingests raw CSV files and forecasts the delay of every flight."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from gatecast.dictionary import KEY_COLUMN, LABEL_COLUMN
from gatecast.jobs.ingest import IngestionStore
from gatecast.jobs.revisions import FlightStore
from gatecast.models.features import NUMERIC_FEATURES, Features
from gatecast.models.linear import LinearLearner, predict
from gatecast.operators.split import SPLIT_BUCKET, is_train_row
from gatecast.sources.csv import CsvLines
from gatecast.sources.ids import get_split_bucket
from gatecast.storage.models import ModelStore


class IncrementalTrainingPipeline:
    """Manage the ingested files, the downstream flight store and the trained models under ``path``.

    Every step commits atomically, so an interrupted run is safe to retry.
    """

    def __init__(
        self, spark: SparkSession, path: str, features: Features = NUMERIC_FEATURES
    ):
        self.files = IngestionStore(spark, f"{path}/files")
        self.store = FlightStore(spark, f"{path}/flights")
        self.models = ModelStore(spark, f"{path}/models")
        self.features = features

    def accept(self, csv: CsvLines) -> None:
        """Validate and load a batch of files into the store, replacing files with the same names."""
        self.files.load(csv, self.store.revised_ids())
        self.files.deliver(self.store)

    def train(self, learner: LinearLearner = LinearLearner()) -> str:
        """Fit on the training split of the stored flights, save the model and return its version."""
        return self.models.save(
            learner.fit(self._flights().filter(is_train_row()), self.features)
        )

    def forecasts(self, version: str | None = None) -> DataFrame:
        """Return each stored flight's ``side``, ``label`` and saved-model ``prediction``, if any.

        ``side`` is the train/test split. It is derived from the flight id, so a revision never
        moves a flight between splits.
        """
        scored_df = predict(self._flights(), {"prediction": self.models.load(version)})
        split_col = when(is_train_row(), "train").otherwise("test").alias("side")
        return scored_df.select(
            KEY_COLUMN,
            split_col,
            col(LABEL_COLUMN).cast("double").alias("label"),
            "prediction",
        )

    def _flights(self) -> DataFrame:
        flights_df = self.store.read().select(
            KEY_COLUMN, LABEL_COLUMN, *self.features.columns
        )
        return flights_df.withColumn(SPLIT_BUCKET, get_split_bucket(KEY_COLUMN))
