"""Versioned model storage. Each save creates a new version."""

from collections.abc import Callable

from pyspark.ml import Transformer
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import SparkSession

from gatecast.storage.commits import CommitLog


class ModelStore:
    """Stores the versions of one model. A version becomes visible only once it is fully saved."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.log = CommitLog(spark, path)

    def versions(self) -> list[str]:
        return [part.id for part in self.log.history()]

    def save(self, model: Transformer) -> str:
        """Save a model, including its feature encoding, and return its version."""
        with self.log.commit() as part:
            model.write().session(self.spark).save(self.log.folder(part))
        return part.id

    def load(self, version: str | None = None) -> Transformer:
        """Load the given version, or the latest by default."""
        parts = [part for part in self.log.history() if version in (None, part.id)]
        if not parts:
            raise FileNotFoundError(f"No such model has been saved at {self.log.path}")
        return DefaultParamsReader.loadParamsInstance(
            self.log.folder(parts[-1]), self.spark
        )

    def load_or_fit(self, fit: Callable[[], Transformer]) -> Transformer:
        """Load the latest version, or fit and save the first, so restarts reuse the same model."""
        if self.versions():
            return self.load()
        model = fit()
        self.save(model)
        return model
