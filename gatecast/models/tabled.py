"""Models that store their parameters in a lookup table, as they may not fit on one machine."""

from pyspark.ml import Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length

from gatecast.operators.joins import lookup_join


class LookupTableModel(Model, MLReadable, MLWritable):
    """Model backed by a ``table`` with one row per ``category`` and ``level``, saved as Parquet."""

    large = Param(
        Params._dummy(), "large", "the categories that are too large to broadcast"
    )
    table: DataFrame

    def keep(self, table: DataFrame, value_bytes: int, broadcast_bytes: int) -> None:
        """Attach a materialised table and record which categories are too large to broadcast.

        Sizes are estimated here so that scoring does not have to compute them.
        """
        size = F.sum(octet_length("level") + value_bytes).alias("size")
        category_sizes = table.groupBy("category").agg(size).collect()
        self.table = table
        self.set(
            self.large,
            [name for name, size in category_sizes if size > broadcast_bytes],
        )

    def with_value(self, df: DataFrame, category: str, value_col: str) -> DataFrame:
        """Look up ``value_col`` by ``_level``, replacing that key with ``_value`` (null if unseen)."""
        lookup_df = self.table.filter(col("category") == category).select(
            "level", value_col
        )
        lookup_df = lookup_df.toDF("_level", "_value")
        if category in self.getOrDefault("large"):
            return lookup_join(
                df, lookup_df, ["_level"], "left", broadcast_bytes=0
            ).drop("_level")
        return df.join(broadcast(lookup_df), "_level", "left").drop("_level")

    def write(self) -> DefaultParamsWriter:
        return _LookupTableModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _LookupTableModelReader(cls)


class _LookupTableModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.table.write.parquet(f"{path}/effects")


class _LookupTableModelReader(DefaultParamsReader):
    def load(self, path: str) -> LookupTableModel:
        model = super().load(path)
        model.table = self.sparkSession.read.parquet(f"{path}/effects")
        return model
