"""Tests for streaming ingestion of CSV exports with varying layouts, using synthetic files and corruption."""

from collections import Counter

import pytest

from gatecast import cli
from gatecast.dictionary import FIELDS, CSV_HEADER, FIELD_NAMES
from gatecast.jobs.revisions import FlightStore
from gatecast.sources.csv import CsvLines
from gatecast.streaming.ingest import IngestFiles
from tests import made_up
from tests.stops import stop_before_commit
from tests.test_csv_records import REMARKS, to_csv_bytes
from tests.test_streaming import delete_last_commit

NULL_MARKERS = ("NA", "NULL")
FLIGHTS = made_up.flights(90)


def make_csv_export(flights: list[dict], step: int = 1, marker: str = "NA") -> bytes:
    """Build a CSV export with multiline remarks, reversing the column order if ``step`` is -1."""
    rows = [["Remark", *(field.header for field in FIELDS)]]
    for i, flight in enumerate(flights):
        values = (
            marker if flight[name] is None else flight[name] for name in FIELD_NAMES
        )
        rows.append([REMARKS[i % len(REMARKS)], *values])
    return to_csv_bytes(row[::step] for row in rows)


def count_field_tuples(flights) -> Counter:
    return Counter(
        tuple(None if f[n] in ("", *NULL_MARKERS) else f[n] for n in FIELD_NAMES)
        for f in flights
    )


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox" / "late").mkdir(parents=True)
    return tmp_path / "inbox"


def test_ingests_exactly_once_across_failures_and_replays(spark, tmp_path, inbox):
    job = IngestFiles(spark, f"{tmp_path}/job", missing=NULL_MARKERS)
    store = FlightStore(spark, f"{tmp_path}/store")

    def run_job() -> None:
        job.start(str(inbox), str(inbox), store).awaitTermination()

    (inbox / "a +%.csv").write_bytes(make_csv_export(FLIGHTS[:30]))
    (inbox / "b.csv").write_bytes(
        make_csv_export(FLIGHTS[30:60], step=-1, marker="NULL")
    )
    with stop_before_commit("/ledger/"):
        run_job()
    run_job()
    (inbox / "late" / "b.csv").write_bytes(make_csv_export(FLIGHTS[60:]))
    with stop_before_commit("/store/"):
        run_job()
    run_job()
    delete_last_commit(tmp_path / "job")
    run_job()
    assert count_field_tuples(store.read().collect()) == count_field_tuples(FLIGHTS)
    loaded_counts = dict(job.loaded.report().select("file_name", "loaded").collect())
    assert loaded_counts == {"a +%.csv": 30, "b.csv": 30, "late/b.csv": 30}
    assert job.refused().isEmpty()


def test_malformed_files_are_quarantined_until_fixed(spark, tmp_path, inbox):
    unclosed_quote_csv = make_csv_export(FLIGHTS[:5]) + b'"never closed'
    malformed_files = {
        "cut off.csv": (unclosed_quote_csv, "ends inside a quoted field"),
        "late/cut off.csv": (unclosed_quote_csv, "ends inside a quoted field"),
        "headless.csv": (b"1,2,3\n", "has no header with the column ArrDelay"),
        "glued.csv": (
            make_csv_export([]) + make_csv_export([], step=-1),
            "has two different headers",
        ),
        "narrow.csv": (
            CSV_HEADER.replace(",TaxiOut", "").encode(),
            "has no column TaxiOut",
        ),
    }
    for name, (content, _) in malformed_files.items():
        (inbox / name).write_bytes(content)
    (inbox / "good.csv").write_bytes(make_csv_export(FLIGHTS[5:]))
    job = IngestFiles(spark, f"{tmp_path}/job", missing=NULL_MARKERS)
    job.start(str(inbox), str(inbox)).awaitTermination()
    assert dict(job.refused().collect()) == {
        name: reason for name, (_, reason) in malformed_files.items()
    }
    assert count_field_tuples(job.loaded.flights().collect()) == count_field_tuples(
        FLIGHTS[5:]
    )

    (inbox / "cut off.csv").write_bytes(make_csv_export(FLIGHTS[:5]))
    job.loaded.load_new(CsvLines.open(spark, f"{inbox}/cut off.csv", str(inbox)))
    assert dict(job.refused().collect()).keys() == malformed_files.keys() - {
        "cut off.csv"
    }
    assert count_field_tuples(job.loaded.flights().collect()) == count_field_tuples(
        FLIGHTS
    )


def test_watch_command_reports_rejected_file_when_it_is_the_only_input(
    spark, tmp_path, inbox, capsys
):
    (inbox / "headless.csv").write_text("1,2,3\n")
    cli.main(["watch", str(inbox), f"{tmp_path}/job"])
    assert f"{inbox}/headless.csv|has no header" in capsys.readouterr().out
    assert IngestFiles(spark, f"{tmp_path}/job").loaded.flights().isEmpty()
