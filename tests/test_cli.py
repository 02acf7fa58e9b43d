import pytest

from gatecast.cli import main, get_reports
from gatecast.jobs.revisions import FlightStore
from gatecast.storage.tables import Table


def test_list_prints_every_report_with_description(capsys):
    main(["list"])
    assert capsys.readouterr().out.splitlines()[::2] == list(get_reports())


@pytest.mark.parametrize(
    "arguments",
    [
        ["train", "flights.csv", "--technique", "4"],
        ["report", "no_such_report", "tables"],
        ["report", "table_profile", "tables", "--every", "1 minute"],
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        main(arguments)


def test_model_trained_on_csv_forecasts_departures(
    spark, awkward_dir, tmp_path, capsys
):
    model_dir = f"{tmp_path}/model"
    lines_path = f"{awkward_dir}/flight_lines.parquet"
    main(
        [
            "train",
            lines_path,
            "--technique",
            "1",
            "--airports",
            "--model-dir",
            model_dir,
        ]
    )
    assert "explained_variance" in capsys.readouterr().out
    main(
        [
            "forecast",
            f"{awkward_dir}/departures.parquet",
            f"{tmp_path}/out",
            "--model-dir",
            model_dir,
        ]
    )
    assert "unknown_airport" in capsys.readouterr().out


def test_ingest_and_revise_commands(spark, awkward_dir, tmp_path, capsys):
    main(["ingest", f"{awkward_dir}/flight_lines.parquet", f"{tmp_path}/files"])
    assert "bare.csv" in capsys.readouterr().out
    flights_path, revisions_path = (
        f"{awkward_dir}/{t}.parquet" for t in ("flights", "flight_revisions")
    )
    store_dir = f"{tmp_path}/store"
    main(
        [
            "revise",
            store_dir,
            "--flights",
            flights_path,
            "--revisions",
            revisions_path,
            "--compact",
        ]
    )
    assert FlightStore(spark, store_dir).read().dropna(subset="revision_id").count() > 0


def test_report_save_option_writes_table(spark, awkward_dir, tmp_path):
    main(["report", "table_profile", awkward_dir, "--save", str(tmp_path)])
    assert Table(spark, str(tmp_path)).read().count() == 19
