"""Check that streaming results match a single batch run across micro-batches and restarts."""

import os
from datetime import timedelta
from pathlib import Path

import pandas as pd
import pytest

from gatecast.dictionary import CSV_HEADER
from gatecast.models.linear import LinearModel
from gatecast.operators.joins import lookup_join
from gatecast.plans import exploration_sql, live, live_sql
from gatecast.sources.csv import CsvLines
from gatecast.sources.tables import read_feed, read_table
from gatecast.streaming.correlation import RunningCorrelations
from gatecast.streaming.ingest import CsvToModelTable
from gatecast.streaming.labels import OverdueLabels, TrainingTable
from gatecast.streaming.monitoring import DailyAccuracy
from tests import made_up
from tests.compare import assert_tables_equal, query
from tests.stops import stop_before_commit

FEED_NAMES = ("departures", "arrivals")
JOBS = {
    live.stream_csv_to_model_table: (live_sql.MODEL_TABLE_FROM_CSV, ["flight_lines"]),
    live.stream_score_departures: (live_sql.LIVE_FORECASTS, ["departures"]),
    live.stream_training_table: (live_sql.LABELLED_DEPARTURES, FEED_NAMES),
    live.stream_daily_accuracy: (live_sql.DAILY_ACCURACY, FEED_NAMES),
    live.stream_overdue_labels: (live_sql.OVERDUE_FLIGHTS, FEED_NAMES),
    live.stream_feature_windows: (live_sql.FEATURE_WINDOWS, ["departures"]),
    live.stream_unknown_airports: (live_sql.UNKNOWN_AIRPORTS, ["departures"]),
    live.stream_online_fit: (live_sql.MODELS_PER_CARRIER, ["flights"]),
    live.stream_correlation_matrix: (exploration_sql.CORRELATIONS, ["flights"]),
    live.stream_screen_features: (exploration_sql.FEATURE_VERDICTS, ["flights"]),
}
APPEND_JOBS = (live.stream_csv_to_model_table, live.stream_score_departures)


def delete_last_commit(out_dir: Path) -> None:
    """Simulate a crash after the last batch was written but before its checkpoint commit."""
    commits_dir = out_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def departure(flight_id: int, **fields) -> dict:
    timestamps = {"takeoff_ts": made_up.START, "sent_ts": made_up.START}
    return {
        "flight_id": flight_id,
        **timestamps,
        "dep_delay": 10,
        "taxi_out": 0,
        **fields,
    }


def make_arrival(
    message_id: int, flight_id: int, hours: float, delay: int | None
) -> dict:
    sent_ts = made_up.START + timedelta(hours=hours)
    return {
        "message_id": message_id,
        "flight_id": flight_id,
        "sent_ts": sent_ts,
        "arr_delay": delay,
    }


def read_feeds(spark, input_dir: Path):
    return (read_feed(spark, str(input_dir), name) for name in FEED_NAMES)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_stream_matches_batch_query_across_failures_and_replays(spark, tmp_path, job):
    (sql, feed_names), tables = JOBS[job], made_up.generate_edge_case_tables()
    input_dir = tmp_path / "data"
    out_dir = tmp_path / "out"
    input_dir.mkdir()
    made_up.write_tables(
        input_dir,
        {name: rows for name, rows in tables.items() if name not in feed_names},
    )
    for batch in range(3):
        for name in feed_names:
            made_up.deliver(input_dir, name, tables[name][batch::3])
        if batch == 1 and job not in APPEND_JOBS:
            with stop_before_commit("/table/"):
                job(spark, str(input_dir), str(out_dir))
        if batch == 2:
            delete_last_commit(out_dir)
        assert_tables_equal(
            job(spark, str(input_dir), str(out_dir)), query(str(input_dir), sql)
        )


def test_correcting_extreme_label_after_failure_restores_exact_metrics(spark, tmp_path):
    accuracy_job = DailyAccuracy(spark, f"{tmp_path}/job")
    model = LinearModel.of(0.25, {"dep_delay": 1.0, "taxi_out": 0.0})
    made_up.deliver(tmp_path, "departures", [departure(1), departure(2)])
    made_up.deliver(
        tmp_path,
        "arrivals",
        [make_arrival(1, 1, 2, 2**31 - 1), make_arrival(2, 2, 2, 7)],
    )
    accuracy_job.start(*read_feeds(spark, tmp_path), model).awaitTermination()
    made_up.deliver(tmp_path, "arrivals", [make_arrival(3, 1, 3, 7)])
    with stop_before_commit("/forecasts/"):
        accuracy_job.start(*read_feeds(spark, tmp_path), model).awaitTermination()
    accuracy_job.start(*read_feeds(spark, tmp_path), model).awaitTermination()
    assert accuracy_job.read().first()[1:] == (2, 3.25, 3.25, 3.25)


def test_correlations_merge_across_batches_of_different_magnitudes(spark, tmp_path):
    labelled = [
        {"flight_num": 2 * 10**9 + i % 7, "arr_delay": i % 7 + i % 5} for i in range(90)
    ]
    unlabelled = [{"flight_num": i, "arr_delay": None} for i in range(200)]
    job = RunningCorrelations(spark, f"{tmp_path}/job")
    feed_args = (spark, str(tmp_path), "flights")
    for rows, origin in [(unlabelled, "A"), (labelled[:40], "A"), (labelled[40:], "B")]:
        made_up.deliver(tmp_path, "flights", [row | {"origin": origin} for row in rows])
        job.start(
            read_feed(*feed_args), "arr_delay", ["flight_num"], ["origin"]
        ).awaitTermination()
    expected_corr = pytest.approx(
        pd.DataFrame(labelled + unlabelled).corr().iloc[0, 1], abs=1e-6
    )
    expected = [
        ("flight_num", "kept", None, expected_corr),
        ("origin", "kept", None, None),
    ]
    assert job.verdicts().collect() == expected
    assert job.verdicts(weak=0.99).first().verdict == "weak"
    with pytest.raises(ValueError, match="follows .*flight_num"):
        job.start(read_feed(*feed_args), "arr_delay", ["distance"], ["origin"])


def test_stream_static_join_supports_table_too_large_to_broadcast(
    spark, awkward_dir, tmp_path
):
    stream_df = read_feed(spark, awkward_dir, "departures")
    path = f"{tmp_path}/table"
    areas_df = read_table(spark, awkward_dir, "airports").selectExpr(
        "airport_code AS origin", "area"
    )
    joined_df = lookup_join(stream_df, areas_df, ["origin"], "left", broadcast_bytes=0)
    writer = joined_df.writeStream.trigger(availableNow=True)
    writer.start(
        path, "parquet", checkpointLocation=f"{tmp_path}/state"
    ).awaitTermination()
    expected_df = read_table(spark, awkward_dir, "departures").join(
        areas_df, "origin", "left"
    )
    assert_tables_equal(spark.read.parquet(path), expected_df.toArrow())


def test_retracted_label_is_removed_from_training_and_accuracy_tables(spark, tmp_path):
    training_job = TrainingTable(spark, f"{tmp_path}/a")
    accuracy_job = DailyAccuracy(spark, f"{tmp_path}/b")
    model = LinearModel.of(0.0, {"dep_delay": 1.0, "taxi_out": 0.0})
    steps = [
        ([], [make_arrival(1, 7, 2, 14)], [], []),
        ([departure(7)], [], [14], [-4.0]),
        (
            [departure(7)],
            [make_arrival(3, 7, 2, 11), make_arrival(9, 7, 1, 99)],
            [11],
            [-1.0],
        ),
        ([], [make_arrival(2, 7, 3, None)], [], []),
    ]
    for departures, arrivals, expected_labels, expected_biases in steps:
        made_up.deliver(tmp_path, "departures", departures)
        made_up.deliver(tmp_path, "arrivals", arrivals)
        training_job.start(*read_feeds(spark, tmp_path)).awaitTermination()
        accuracy_job.start(*read_feeds(spark, tmp_path), model).awaitTermination()
        assert [
            row.arr_delay for row in training_job.read().collect()
        ] == expected_labels
        assert [row.bias for row in accuracy_job.read().collect()] == expected_biases


def test_flight_is_overdue_only_after_24_hours(spark, tmp_path):
    made_up.deliver(tmp_path, "departures", map(departure, (1, 2, 3)))
    made_up.deliver(
        tmp_path,
        "arrivals",
        [make_arrival(1, 1, 24, None), make_arrival(2, 2, 24 + 1e-9, 5)],
    )
    job = OverdueLabels(spark, f"{tmp_path}/job")
    job.start(*read_feeds(spark, tmp_path)).awaitTermination()

    def get_statuses_after(hours: int) -> dict:
        overdue_df = job.read(made_up.START + timedelta(hours=hours))
        return dict(overdue_df.select("flight_id", "status").collect())

    assert get_statuses_after(24) == {2: "late"}
    assert get_statuses_after(25) == {2: "late", 3: "missing"}


def test_running_job_ingests_each_csv_file_once_regardless_of_age(spark, tmp_path):
    job = CsvToModelTable(spark, f"{tmp_path}/job", every="100 milliseconds")
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    streaming_query = job.start(CsvLines.watch(spark, str(input_dir)))
    try:
        for delay in ("1", "NaN", " 2.5 "):
            line = made_up.to_csv_line({}, arr_delay=delay, origin="NA", dest="")
            staged_file = tmp_path / f"{len(list(input_dir.iterdir()))}.csv"
            staged_file.write_text(f"{CSV_HEADER}\n{line}\n")
            if delay == " 2.5 ":
                os.utime(staged_file, (made_up.START.timestamp(),) * 2)
            staged_file.rename(input_dir / staged_file.name)
            streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert sorted(job.read().collect()) == [
        ("0.csv", "NA", None, 1.0, None, None),
        ("2.csv", "NA", None, 2.5, None, None),
    ]


def test_state_is_stored_on_disk_and_session_config_is_unchanged(
    spark, awkward_dir, tmp_path
):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    conf_before = session.conf.getAll
    live.stream_online_fit(session, awkward_dir, str(tmp_path))
    assert session.conf.getAll == conf_before
    changelogs = list(tmp_path.glob("checkpoint/state/0/*/1.changelog"))
    assert len(changelogs) == spark.sparkContext.defaultParallelism
