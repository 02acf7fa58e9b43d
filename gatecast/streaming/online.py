"""Linear models updated incrementally from streaming flight records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from gatecast.models.features import NUMERIC_FEATURES, Features
from gatecast.models.grouped import build_ridge_columns
from gatecast.streaming.base import UpsertJob


class OnlineRidgeRegression(UpsertJob):
    """Maintains one ridge model per carrier, equivalent to a batch fit on all its records so far.

    The state holds only a few sufficient statistics per carrier, so records are never reread.
    """

    key = ("unique_carrier",)

    def start(
        self, flights_df: DataFrame, features: Features = NUMERIC_FEATURES
    ) -> StreamingQuery:
        ridge = build_ridge_columns(features)
        moments = col("moments")
        model = col("model")
        by_carrier = flights_df.filter(features.complete()).groupBy(*self.key)
        moments_df = by_carrier.agg(ridge.moments().alias("moments"))
        fitted_df = moments_df.withColumn("model", ridge.fit(moments))
        rmse = ridge.rmse(model, moments).alias("rmse")
        return self._start(fitted_df.select(*self.key, "moments.n", "model.*", rmse))
