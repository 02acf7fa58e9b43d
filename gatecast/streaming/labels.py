"""Streaming jobs that match departures with the labels reported for them later."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from gatecast.dictionary import KEY_COLUMN, LABEL_COLUMN
from gatecast.functions.time import MICROS_PER_HOUR
from gatecast.streaming.base import UpsertJob


def aggregate_per_flight(
    departures_df: DataFrame,
    fields: Sequence[str],
    arrivals_df: DataFrame,
    arrival_agg: Column,
) -> DataFrame:
    """Return each departed flight's ``fields`` and an aggregate of its arrival messages.

    A stream-stream join would keep every message in state and emit every matching pair per flight.
    The feeds are unioned and aggregated instead, which keeps one row per flight, handles
    out-of-order messages, and ignores duplicates as long as ``arrival_agg`` is a min or max.
    """
    departed_df = departures_df.select(KEY_COLUMN, struct(*fields).alias("departure"))
    messages_df = departed_df.unionByName(arrivals_df, allowMissingColumns=True)
    flights_df = messages_df.groupBy(KEY_COLUMN).agg(
        F.max("departure").alias("departure"), arrival_agg
    )
    flights_df = flights_df.filter(col("departure").isNotNull())
    return flights_df.select("*", "departure.*").drop("departure")


def with_latest_label(
    departures_df: DataFrame, fields: Sequence[str], arrivals_df: DataFrame
) -> DataFrame:
    """Return departed flights with the nullable label and ``message_id`` of their latest message."""
    message = struct("sent_ts", "message_id", LABEL_COLUMN).alias("last")
    flights_df = aggregate_per_flight(
        departures_df,
        fields,
        arrivals_df.select(KEY_COLUMN, message),
        F.max("last").alias("last"),
    )
    return flights_df.select(
        KEY_COLUMN, *fields, f"last.{LABEL_COLUMN}", "last.message_id"
    )


class TrainingTable(UpsertJob):
    """Maintains departures with their current label. Retracting a label removes the row."""

    def start(self, departures_df: DataFrame, arrivals_df: DataFrame) -> StreamingQuery:
        fields = ["takeoff_ts", "origin", "dest", "dep_delay", "taxi_out"]
        flights_df = with_latest_label(departures_df, fields, arrivals_df)
        return self._start(flights_df.filter(col("message_id").isNotNull()))

    def read(self) -> DataFrame:
        return self.table.read().filter(col(LABEL_COLUMN).isNotNull())


class OverdueLabels(UpsertJob):
    """Tracks flights whose outcome is missing or was first reported over ``HOURS`` after take-off."""

    HOURS = 24

    def start(self, departures_df: DataFrame, arrivals_df: DataFrame) -> StreamingQuery:
        timestamped_df = departures_df.filter(col("takeoff_ts").isNotNull())
        first_sent_agg = F.min("sent_ts").alias("first_sent_ts")
        flights_df = aggregate_per_flight(
            timestamped_df,
            ["takeoff_ts"],
            arrivals_df.select(KEY_COLUMN, "sent_ts"),
            first_sent_agg,
        )
        first_sent_ts = col("first_sent_ts")
        status = when(first_sent_ts.isNull(), "missing").when(
            self._past_due(first_sent_ts), "late"
        )
        return self._start(
            flights_df.select(
                KEY_COLUMN, "takeoff_ts", first_sent_ts, status.alias("status")
            )
        )

    def read(self, as_of: datetime | None = None) -> DataFrame:
        """Return overdue flights. If ``as_of`` is given, exclude those not yet due at that time."""
        overdue_df = self.table.read().filter(col("status").isNotNull())
        if as_of is None:
            return overdue_df
        return overdue_df.filter((col("status") == "late") | self._past_due(lit(as_of)))

    def _past_due(self, timestamp: Column) -> Column:
        return (
            unix_micros(timestamp) - unix_micros("takeoff_ts")
            > self.HOURS * MICROS_PER_HOUR
        )
