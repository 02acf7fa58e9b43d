"""Test shuffle volume and edge cases in compute_recent_delays. All messages are synthetic."""

import random
from datetime import timedelta
from unittest.mock import patch

import pytest

from gatecast.operators import recent_delays as operator
from gatecast.operators.frames import create_local_df
from gatecast.plans import preparation, preparation_sql
from gatecast.storage import shared
from tests import made_up
from tests.compare import assert_tables_equal, query

DEPARTURES_SCHEMA = (
    "flight_id long, takeoff_ts timestamp, sent_ts timestamp, origin string, dest string, "
    "dep_delay int"
)
ARRIVALS_SCHEMA = "message_id long, flight_id long, sent_ts timestamp, arr_delay int"


def at(minutes: float | None):
    return None if minutes is None else made_up.START + timedelta(minutes=minutes)


def collect_recent_delays(spark, departures, arrivals) -> dict:
    departure_rows = (
        (i, at(takeoff), at(sent), *rest) for i, takeoff, sent, *rest in departures
    )
    arrival_rows = (
        (message_id, i, at(sent), delay)
        for message_id, (i, sent, delay) in enumerate(arrivals)
    )
    feeds = create_local_df(spark, departure_rows, DEPARTURES_SCHEMA), create_local_df(
        spark, arrival_rows, ARRIVALS_SCHEMA
    )
    return {row[0]: row[1:] for row in operator.compute_recent_delays(*feeds).collect()}


def count_shuffled_rows(plan) -> int:
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    records_written = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(index)) for index in range(children.size())
    )
    return child_total + (
        records_written.get().value() if records_written.isDefined() else 0
    )


def test_delta_and_takeoff_events_are_shuffled_once(spark):
    rng = random.Random(1)
    original_store = shared._store
    shuffle_counts = []
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    times = list(enumerate(rng.uniform(0, 600) for _ in range(2000)))
    departures = [(i, time, time + 0.5, "A", "Z", i % 40) for i, time in times]

    def store_spy(df, created):
        df.collect()
        shuffle_counts.append(
            count_shuffled_rows(df._jdf.queryExecution().executedPlan())
        )
        return original_store(df, created)

    with patch.object(shared, "_store", store_spy):
        assert len(
            collect_recent_delays(
                session, departures, [(i, t + 90, 7) for i, t in times]
            )
        ) == len(times)
    # Shuffled rows per flight: 6 to join messages, 6 for delta and takeoff events, 2 for the result.
    assert sum(shuffle_counts) < 15 * len(times)


@pytest.mark.parametrize("max_events", [100_000, 0])
def test_handles_null_keys_and_conflicting_messages(spark, monkeypatch, max_events):
    monkeypatch.setattr(operator, "_MAX_EVENTS_PER_RANGE", max_events, raising=False)
    departures = [
        # One sent before takeoff, one with a null sent_ts, and one with null airport codes.
        *(
            (1, 60, 10, "A", "Z", 4),
            (2, 70, None, "A", "Z", 500),
            (3, 80, 81, None, None, 500),
        ),
        # Three distinct messages for one flight_id, two of them sent before one of its takeoffs.
        *(
            (4, 20, 21, "A", "Z", 8),
            (4, 130, 131, "A", "Z", 500),
            (4, None, 30, "A", "Y", 12),
        ),
        # Null flight_id: one shares its takeoff time with another flight, the other does not.
        *((None, 60, 5, "A", "Z", 500), (None, 65, 5, "A", "Z", 500)),
    ]
    arrivals = [(1, 40, 10), (2, 50, 30), (3, 85, 500), (None, 45, 500), (1, None, 500)]
    assert collect_recent_delays(spark, departures * 2, arrivals) == {
        1: (2, 10.0, 1, 30.0),
        2: (3, 8.0, 1, 10.0),
        3: (0, None, 0, None),
        4: (2, 4.0, 2, 20.0),
        None: (3, 8.0, 2, 20.0),
    }
    assert collect_recent_delays(spark, [], arrivals) == {}


@pytest.mark.parametrize("max_events", [30, 5])
def test_splits_skewed_hours_and_preaggregates_skewed_timestamps(
    spark, monkeypatch, max_events
):
    monkeypatch.setattr(operator, "_MAX_EVENTS_PER_RANGE", max_events)
    original_running_sums = operator._running_sums
    range_sizes = []
    departures = [
        (i, i // 10 * 5 + 1, i // 10 * 5 + 2, "A", None, 3) for i in range(120)
    ]

    def running_sums_spy(events, ranges):
        range_sizes.extend(
            row[-1] for row in events.groupBy("role", "code", "range").count().collect()
        )
        return original_running_sums(events, ranges)

    monkeypatch.setattr(operator, "_running_sums", running_sums_spy)
    expected = {
        i: (i // 10 * 10, 3.0 if i >= 10 else None, 0, None) for i in range(120)
    }
    assert collect_recent_delays(spark, departures, []) == expected
    assert max(range_sizes) <= max_events


def test_preaggregating_by_timestamp_preserves_delays(spark, monkeypatch, awkward_dir):
    monkeypatch.setattr(operator, "_MAX_EVENTS_PER_RANGE", 0)
    result_df = preparation.delays_known_at_takeoff(spark, awkward_dir)
    assert_tables_equal(result_df, query(awkward_dir, preparation_sql.RECENT_DELAYS))
