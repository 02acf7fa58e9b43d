"""Point-in-time features for a live flight, from other flights' delays as known at its take-off.

Each message is valid for one interval: from when it is sent until it expires or is corrected.
To avoid joining each flight to every message for its airport, intervals are converted to start and
end deltas, and a running sum over time gives the state at each take-off. Times are in microseconds.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnull,
    lead,
    least,
    lit,
    posexplode,
    stack,
    struct,
    try_divide,
    unix_micros,
    when,
)

from gatecast.dictionary import KEY_COLUMN, LABEL_COLUMN
from gatecast.functions.time import MICROS_PER_HOUR
from gatecast.operators.ranks import add_cumulative_counts
from gatecast.storage.shared import Materializer, materialize, scratch

# Maps each airport role to the delay observed at that airport.
DELAY_COLUMN_BY_ROLE = {"origin": "dep_delay", "dest": LABEL_COLUMN}

_SUM_COLUMNS = ("n", "total")
_LOCATION_KEY = ("role", "code")
_EVENT_KEY = (*_LOCATION_KEY, "range", "at")

# Use the largest time bucket that keeps each airport's events within a few MB per bucket.
_MICROS_PER_BUCKET = (MICROS_PER_HOUR, MICROS_PER_HOUR // 12)
_MAX_EVENTS_PER_RANGE = 100_000
_BUCKETS_PER_WINDOW = 256


def compute_recent_delays(
    departures: DataFrame, arrivals: DataFrame, hours: int = 3
) -> DataFrame:
    """Return the count and mean of recent airport delays for each flight with a take-off time.

    ``origin_dep_delay`` averages other departures from its origin. ``dest_arr_delay`` averages the
    latest known arrival message of each other flight known to be bound for its destination.
    Only messages sent strictly before take-off, and at most ``hours`` earlier, are included.
    Redelivered messages are deduplicated, and null airport codes never match.
    """
    lookback_micros = hours * MICROS_PER_HOUR
    at = col("at")
    with scratch(departures.sparkSession) as store:
        flights = store(_flights(departures))
        intervals_df = store(
            _build_delay_intervals(
                flights,
                _build_label_intervals(arrivals, lookback_micros),
                lookback_micros,
            )
        )
        role_codes = posexplode(array(*DELAY_COLUMN_BY_ROLE)).alias("role", "code")
        lookups_df = flights.filter(at.isNotNull()).select(
            KEY_COLUMN, "is_early", "at", role_codes
        )

        early_df = lookups_df.filter("is_early").select(KEY_COLUMN, "role", "at")
        own_delays_df = intervals_df.filter("is_early").join(
            early_df, [KEY_COLUMN, "role"]
        )
        own_delays_df = own_delays_df.filter((col("start") < at) & (at <= col("end")))
        own_delays_df = own_delays_df.select(
            KEY_COLUMN, "role", lit(-1).alias("n"), (-col("delay")).alias("total")
        )
        totals_df = _compute_totals_as_of(intervals_df, lookups_df, store).select(
            own_delays_df.columns
        )

        def build_role_aggregates(role_index: int, role: str) -> tuple[Column, Column]:
            n, total = (
                F.sum(when(col("role") == role_index, col(name)))
                for name in _SUM_COLUMNS
            )
            mean = try_divide(total, n).alias(f"{role}_{DELAY_COLUMN_BY_ROLE[role]}")
            return coalesce(n, lit(0)).alias(f"{role}_n"), mean

        agg_exprs = (
            column
            for indexed_role in enumerate(DELAY_COLUMN_BY_ROLE)
            for column in build_role_aggregates(*indexed_role)
        )
        return materialize(
            totals_df.union(own_delays_df).groupBy(KEY_COLUMN).agg(*agg_exprs)
        )


def _flights(departures: DataFrame) -> DataFrame:
    """Deduplicate departure messages and add the per-flight ``is_early`` flag.

    A flight is early if any of its messages has no sent time or was sent before take-off. Delays
    are only valid once the departure is known, so only early flights can see their own delays.
    """
    time_cols = unix_micros("takeoff_ts").alias("at"), unix_micros("sent_ts").alias(
        "sent"
    )
    messages = collect_set(
        struct(*time_cols, *DELAY_COLUMN_BY_ROLE, "dep_delay")
    ).alias("messages")
    takeoff_times = col("messages.at")
    sent_times = col("messages.sent")
    is_early = exists(sent_times, isnull) | (
        array_min(sent_times) < array_max(takeoff_times)
    )
    grouped_df = (
        departures.groupBy(KEY_COLUMN).agg(messages).withColumn("is_early", is_early)
    )
    return grouped_df.select(KEY_COLUMN, "is_early", inline("messages"))


def _build_label_intervals(arrivals: DataFrame, lookback_micros: int) -> DataFrame:
    """Return the latest arrival message per flight and timestamp, with its validity interval.

    The next message only matters if it is sent within ``lookback_micros``. Messages are therefore
    partitioned into time buckets of that length and replicated into the preceding bucket
    (``guest = 1``), so no task has to process all of a flight's messages.
    """
    sent = col("sent")
    latest_delay = F.max(struct("message_id", LABEL_COLUMN))[LABEL_COLUMN].alias(
        "delay"
    )
    messages_df = arrivals.groupBy(
        KEY_COLUMN, unix_micros("sent_ts").alias("sent")
    ).agg(latest_delay)
    replicated_df = messages_df.withColumn("guest", explode(lit([0, 1])))
    bucket_window = Window.partitionBy(
        KEY_COLUMN, floor(sent / lookback_micros) - col("guest")
    ).orderBy(sent)
    intervals_df = replicated_df.withColumn(
        "end", least(lead(sent).over(bucket_window), sent + lookback_micros)
    )
    return intervals_df.filter("guest = 0").select(
        KEY_COLUMN, sent.alias("start"), "end", "delay"
    )


def _build_delay_intervals(
    flights: DataFrame, labels: DataFrame, lookback_micros: int
) -> DataFrame:
    """Return each ``delay`` with its ``role``, ``code`` and validity interval ``(start, end]``."""
    sent = col("sent")
    flight_cols = (KEY_COLUMN, "is_early")
    departures_df = flights.select(
        *flight_cols, lit(0), "origin", sent, sent + lookback_micros, "dep_delay"
    )
    arrivals_df = labels.join(flights, KEY_COLUMN).select(
        *flight_cols, lit(1), "dest", greatest("start", sent), "end", "delay"
    )
    intervals_df = departures_df.union(arrivals_df).toDF(
        *flight_cols, *_LOCATION_KEY, "start", "end", "delay"
    )
    intervals_df = intervals_df.dropna(subset=[KEY_COLUMN, "code", "delay"]).filter(
        "start < end"
    )
    return intervals_df.withColumn("delay", col("delay").cast("long"))


def _compute_totals_as_of(
    intervals_df: DataFrame, lookups_df: DataFrame, store: Materializer
) -> DataFrame:
    """Return each lookup row with the count ``n`` and ``total`` of the delays valid at its time.

    Take-offs are unioned with the deltas and sorted per time bucket, so both are shuffled once. If
    even the smallest buckets hold too many events, events are pre-aggregated by timestamp.
    """
    delay = col("delay")
    start_delta = (col("start") + 1, lit(1), delay)
    end_delta = (col("end") + 1, lit(-1), -delay)
    deltas_df = intervals_df.select(
        *_LOCATION_KEY,
        stack(lit(2), *start_delta, *end_delta).alias("at", *_SUM_COLUMNS),
    )
    takeoffs_df = lookups_df.withColumn("is_asked", col(KEY_COLUMN).isNotNull())
    for bucket_micros in _MICROS_PER_BUCKET:
        events = _assign_time_buckets(
            deltas_df.unionByName(takeoffs_df, allowMissingColumns=True), bucket_micros
        )
        ranges = store(_aggregate_events(events, "range"))
        if ranges.filter(col("size") > _MAX_EVENTS_PER_RANGE).isEmpty():
            return _running_sums(events, ranges)
    totals_df = _running_sums(_aggregate_events(events, "range", "at"), ranges).select(
        *_EVENT_KEY, *_SUM_COLUMNS
    )
    return _assign_time_buckets(lookups_df, bucket_micros).join(
        store(totals_df), list(_EVENT_KEY), "left"
    )


def _assign_time_buckets(events: DataFrame, bucket_micros: int) -> DataFrame:
    """Split each timestamp into a bucket index ``range`` and an offset ``at`` within the bucket."""
    return events.withColumns(
        {"range": expr(f"at div {bucket_micros}"), "at": col("at") % bucket_micros}
    )


def _aggregate_events(events: DataFrame, *time_cols: str) -> DataFrame:
    """Aggregate events by location and ``time_cols``, with the event count in ``size``."""
    sum_exprs = (coalesce(F.sum(name), lit(0)).alias(name) for name in _SUM_COLUMNS)
    metadata_exprs = bool_or("is_asked").alias("is_asked"), count("*").alias("size")
    return events.groupBy(*_LOCATION_KEY, *time_cols).agg(*sum_exprs, *metadata_exprs)


def _running_sums(events: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return take-offs with running sums, seeding each bucket with the total of all earlier ones.

    A take-off with a null id only gets sums if another flight has a lookup at the same location
    and time.
    """
    cumulative_df = add_cumulative_counts(
        ranges, _LOCATION_KEY, "range", _SUM_COLUMNS, _BUCKETS_PER_WINDOW
    )
    prior_totals = (
        (col(f"{name}_upto") - col(name)).alias(name) for name in _SUM_COLUMNS
    )
    offsets_df = cumulative_df.filter("is_asked").select(
        *_LOCATION_KEY, "range", *prior_totals
    )
    seeded_df = events.unionByName(offsets_df, allowMissingColumns=True)

    at, is_lookup = col("at"), col("is_asked")
    cumulative_window = Window.partitionBy(*_LOCATION_KEY, "range").orderBy(
        at.asc_nulls_first()
    )
    cumulative_window = cumulative_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_lookup_time = F.max(when(is_lookup, at)).over(cumulative_window) == at
    sum_exprs = {
        name: when(is_lookup_time, F.sum(name).over(cumulative_window))
        for name in _SUM_COLUMNS
    }
    return seeded_df.withColumns(sum_exprs).filter(is_lookup.isNotNull())
