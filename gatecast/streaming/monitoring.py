"""Streaming jobs that monitor a live model's input features and accuracy."""

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    size,
    sqrt,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from gatecast.dictionary import KEY_COLUMN, LABEL_COLUMN
from gatecast.functions.time import utc_date
from gatecast.models.encoding import count_categories
from gatecast.models.features import AIRPORT_FEATURES, NUMERIC_FEATURES
from gatecast.operators.audit import flag_unknown_categories
from gatecast.operators.frames import all_not_null
from gatecast.storage.shared import scratch
from gatecast.storage.tables import KeyedTable, Table
from gatecast.streaming.base import UpsertJob, deduplicate_messages
from gatecast.streaming.labels import with_latest_label

_ERROR_SUM_COLUMNS = ("squared", "absolute", "signed")


class FeatureWindows(UpsertJob):
    """Tracks flight counts, incomplete rows and feature means per origin and sliding window.

    Windows are three hours long and slide by one hour.
    """

    key = ("origin", "window_start")

    def start(self, departures_df: DataFrame) -> StreamingQuery:
        timestamped_df = departures_df.filter(col("takeoff_ts").isNotNull())
        flights_df = deduplicate_messages(
            timestamped_df.select(
                KEY_COLUMN, "takeoff_ts", "origin", *NUMERIC_FEATURES.numeric
            )
        )
        windows_df = flights_df.groupBy(
            "origin", window("takeoff_ts", "3 hours", "1 hour")
        ).agg(
            count("*").alias("n"),
            count_if(~all_not_null(NUMERIC_FEATURES.numeric)).alias("incomplete"),
            *(
                avg(feature).alias(f"mean_{feature}")
                for feature in NUMERIC_FEATURES.numeric
            ),
        )
        window_start = col("window.start").alias("window_start")
        return self._start(
            windows_df.select("origin", window_start, *windows_df.columns[2:])
        )


class UnknownAirports(UpsertJob):
    """Tracks codes in the live feed that an airport model trained on historical data would skip."""

    key = ("role", "code")

    def start(self, departures_df: DataFrame, flights_df: DataFrame) -> StreamingQuery:
        """Start the job. The first run derives the known codes from ``flights_df`` and saves them."""
        airport_columns = AIRPORT_FEATURES.categorical
        known_codes = Table(self.spark, f"{self.path}/known")
        if not known_codes.exists():
            known_codes.replace(
                count_categories(
                    flights_df.filter(AIRPORT_FEATURES.labelled()), airport_columns
                )
            )
        flagged_df = flag_unknown_categories(
            departures_df, known_codes.read(), airport_columns
        )
        # Filter first so deduplication state holds only the few flights with an unknown code.
        flagged_df = flagged_df.select(KEY_COLUMN, "takeoff_ts", "unknown").filter(
            size("unknown") > 0
        )
        codes_df = deduplicate_messages(flagged_df).select(
            "takeoff_ts", inline("unknown")
        )
        occurrences_df = codes_df.filter(col("code").isNotNull())
        return self._start(
            occurrences_df.groupBy(*self.key).agg(
                count("*").alias("n"),
                F.min("takeoff_ts").alias("first_takeoff"),
                F.max("takeoff_ts").alias("last_takeoff"),
            )
        )


class DailyAccuracy(UpsertJob):
    """Tracks model error per take-off date as labels arrive, are corrected or are retracted.

    A stream cannot aggregate rows that it later updates, so each day keeps running sums. A batch
    subtracts its flights' previous errors and adds their new ones. The sums are decimals, so
    corrections cancel exactly, and each day stores its last batch ID to avoid double counting.
    """

    key = ("takeoff_date",)

    @property
    def forecasts(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.path}/forecasts", [*self.key, KEY_COLUMN], self.key
        )

    def start(
        self, departures_df: DataFrame, arrivals_df: DataFrame, model: Transformer
    ) -> StreamingQuery:
        timestamped_df = departures_df.filter(col("takeoff_ts").isNotNull())
        scored_df = model.transform(timestamped_df).withColumn(
            "takeoff_date", utc_date(col("takeoff_ts"))
        )
        flights_df = with_latest_label(
            scored_df, ["takeoff_date", "prediction"], arrivals_df
        )
        return self._start(
            flights_df.filter(col("message_id").isNotNull()).drop("message_id")
        )

    def read(self) -> DataFrame:
        mse, mae, bias = (
            col(name).cast("double") / col("n") for name in _ERROR_SUM_COLUMNS
        )
        metrics = sqrt(mse).alias("rmse"), mae.alias("mae"), bias.alias("bias")
        return self.table.read().filter(col("n") > 0).select(*self.key, "n", *metrics)

    def _store(self, batch_df: DataFrame, number: int) -> None:
        error = (col("prediction") - col(LABEL_COLUMN)).alias("error")
        with scratch(self.spark) as materialize:
            errors_df = materialize(batch_df.select(*self.key, KEY_COLUMN, error))
            terms_df = self._terms(errors_df, 1)
            if self.forecasts.exists():
                terms_df = terms_df.union(
                    self._terms(self.forecasts.read_keys(errors_df), -1)
                )
            if self.table.exists():
                daily_totals_df = self.table.read_keys(
                    errors_df.select(*self.key).distinct()
                )
                terms_df = terms_df.unionByName(daily_totals_df)
            totals = (F.sum(name).alias(name) for name in ("n", *_ERROR_SUM_COLUMNS))
            daily_totals_df = terms_df.groupBy(*self.key).agg(
                *totals, F.max("batch").alias("batch")
            )
            pending_updates_df = daily_totals_df.filter(col("batch") < number)
            self.table.upsert(
                pending_updates_df.withColumn("batch", lit(number).cast("long"))
            )
            self.forecasts.upsert(errors_df)

    def _terms(self, errors_df: DataFrame, sign: int) -> DataFrame:
        error = col("error")
        error_terms = zip(
            _ERROR_SUM_COLUMNS, (error * error, F.abs(error), error), strict=True
        )
        return errors_df.filter(error.isNotNull()).select(
            *self.key,
            lit(sign).cast("long").alias("n"),
            *(
                (sign * value).cast("decimal(38,14)").alias(name)
                for name, value in error_terms
            ),
            lit(-1).cast("long").alias("batch"),
        )
