"""The command line. Run ``python -m gatecast``, or give ``__main__.py`` to spark-submit."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gatecast.jobs.delay import run_delay_job
from gatecast.jobs.experiment import TECHNIQUES
from gatecast.jobs.exploration import run_exploration_job
from gatecast.jobs.forecast import write_forecasts
from gatecast.jobs.ingest import IngestionStore, convert_to_flights
from gatecast.jobs.retrain import ModelRegistry
from gatecast.jobs.revisions import FlightStore
from gatecast.plans import (
    evaluation,
    experiments,
    exploration,
    linear,
    live,
    loading,
    preparation,
    trees,
)
from gatecast.session import build_session
from gatecast.sources.csv import DEFAULT_NULL_VALUE, CsvLines
from gatecast.storage.models import ModelStore
from gatecast.storage.tables import overwrite_table
from gatecast.streaming.ingest import IngestFiles

_REPORT_MODULES = (
    loading,
    exploration,
    preparation,
    linear,
    trees,
    evaluation,
    experiments,
    live,
)


def get_reports() -> dict[str, Callable[..., DataFrame]]:
    """The ready-made reports by name."""
    return {
        name: report
        for module in _REPORT_MODULES
        for name, report in vars(module).items()
        if inspect.isfunction(report)
        and report.__module__ == module.__name__
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.run is None:
        for name, report in get_reports().items():
            print(f"{name}\n    {inspect.getdoc(report).splitlines()[0]}")
        return
    if args.run is _report:
        accepted = inspect.signature(get_reports()[args.name]).parameters
        for option in _get_report_options(args).keys() - accepted.keys():
            parser.error(f"{args.name} takes no --{option.replace('_', '-')}")
    result = args.run(build_session(), args)
    if result is not None:
        result.show(args.rows, truncate=False)


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train a delay model on CSV files and print its holdout accuracy."""
    choices = args.technique, args.airports, args.model_dir, args.missing
    return run_delay_job(spark, args.csv, *choices)


def _forecast(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Forecast departures with a saved model, and print how many could be scored."""
    if args.registry:
        model = ModelRegistry(spark, args.registry).serving_model()
    else:
        model = ModelStore(spark, args.model_dir).load()
    forecasts = write_forecasts(
        model, spark.read.parquet(args.departures), args.out_dir
    )
    return forecasts.groupBy("status").count()


def _predict(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply a saved model to any table that has its fields, such as a timetable."""
    model = ModelStore(spark, args.model_dir).load()
    rows = spark.read.parquet(args.table)
    return overwrite_table(
        model.transform(rows).select(*rows.columns, "prediction"), args.out_dir
    )


def _explore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the data for a plot of distance against delay, and print its trend line."""
    return run_exploration_job(spark, args.csv, args.out_dir)


def _convert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn CSV files into the flight table that the reports read."""
    convert_to_flights(CsvLines.open(spark, args.csv, args.root), args.data_dir)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load new CSV files into a table by year, and print what became of their lines."""
    loaded = IngestionStore(spark, args.out_dir, args.missing)
    load = loaded.load if args.replace else loaded.load_new
    store = FlightStore(spark, args.store) if args.store else None
    load(CsvLines.open(spark, args.csv, args.root), taken=store and store.revised_ids())
    if store:
        loaded.deliver(store)
    return loaded.report().orderBy("file_name")


def _watch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest CSV files as they arrive, and print those that had to be set aside."""
    job = IngestFiles(spark, args.out_dir, args.every, args.missing)
    store = FlightStore(spark, args.store) if args.store else None
    job.start(args.csv, args.root, store).awaitTermination()
    return job.refused().orderBy("file_name")


def _revise(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add flights and deliveries of revisions to a flight store."""
    store = FlightStore(spark, args.store)
    for path in args.flights:
        store.load(spark.read.parquet(path))
    for path in args.revisions:
        store.apply(spark.read.parquet(path))
    if args.compact:
        store.table.compact()


def _retrain(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Retrain if a flight store has changed, promote a better model, and print the decisions."""
    registry = ModelRegistry(spark, args.registry)
    registry.retrain(FlightStore(spark, args.store), min_gain=args.min_gain)
    return registry.history().orderBy(
        "cycle", "validation_rmse", ascending=[False, True]
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made report or streaming job on a folder of tables."""
    result = get_reports()[args.name](spark, args.data_dir, **_get_report_options(args))
    return overwrite_table(result, args.save) if args.save else result


def _get_report_options(args: argparse.Namespace) -> dict[str, str]:
    return {name: vars(args)[name] for name in ("out_dir", "every") if vars(args)[name]}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "gatecast", description="Forecast flight arrival delays."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("list", help="List the ready-made reports.").set_defaults(
        run=None
    )

    def command(run: Callable) -> argparse.ArgumentParser:
        own = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        own.add_argument("--rows", type=int, default=50, help="how many rows to print")
        own.set_defaults(run=run)
        return own

    csv_help = "a headed CSV file, a folder or a pattern"
    root_help = "name files by their path below this folder, so that ids survive a move"
    train = command(_train)
    train.add_argument("csv", help=csv_help)
    techniques = ", ".join(
        f"{number}: {name}" for number, (name, _) in TECHNIQUES.items()
    )
    train.add_argument(
        "--technique", type=int, choices=TECHNIQUES, required=True, help=techniques
    )
    train.add_argument(
        "--airports", action="store_true", help="also learn from origin and dest"
    )
    train.add_argument("--model-dir", help="where to save the model")
    train.add_argument(
        "--missing", nargs="*", default=[], help="codes that mean no airport, as NA"
    )

    forecast = command(_forecast)
    forecast.add_argument("departures", help="a Parquet table of departures")
    forecast.add_argument("out_dir", help="the table of forecasts")
    model = forecast.add_mutually_exclusive_group(required=True)
    model.add_argument("--model-dir", help="use the latest model saved here")
    model.add_argument("--registry", help="use the serving model of this registry")

    predict = command(_predict)
    predict.add_argument("model_dir", help="use the latest model saved here")
    predict.add_argument("table", help="a Parquet table of flights")
    predict.add_argument(
        "out_dir", help="the table of these flights with their predictions"
    )

    explore = command(_explore)
    explore.add_argument("csv", help=csv_help)
    explore.add_argument("out_dir", help="where to write the plot's tables")

    convert = command(_convert)
    convert.add_argument("csv", help=csv_help)
    convert.add_argument("data_dir", help="where to write flights.parquet")
    convert.add_argument("--root", help=root_help)

    ingest, watch = command(_ingest), command(_watch)
    for loader in (ingest, watch):
        loader.add_argument("csv", help=csv_help)
        loader.add_argument("out_dir", help="the table of loaded files")
        loader.add_argument("--root", help=root_help)
        loader.add_argument(
            "--store", help="a flight store to keep in step with the loaded files"
        )
        loader.add_argument(
            "--missing",
            nargs="*",
            default=[DEFAULT_NULL_VALUE],
            help="markers of no value",
        )
    ingest.add_argument(
        "--replace", action="store_true", help="also load files loaded before"
    )
    watch.add_argument(
        "--every", help="keep running, and look for files every '1 minute' or so"
    )

    revise = command(_revise)
    revise.add_argument("store", help="the flight store")
    revise.add_argument(
        "--flights", nargs="*", default=[], help="Parquet tables of flights"
    )
    revise.add_argument(
        "--revisions", nargs="*", default=[], help="Parquet tables of revisions"
    )
    revise.add_argument(
        "--compact", action="store_true", help="then rewrite it for fast reads"
    )

    retrain = command(_retrain)
    retrain.add_argument("store", help="the flight store")
    retrain.add_argument("registry", help="where models and decisions are kept")
    retrain.add_argument(
        "--min-gain", type=float, default=0.0, help="minutes of RMSE to beat"
    )

    report = command(_report)
    report.add_argument(
        "name", choices=get_reports(), metavar="name", help="see the list command"
    )
    report.add_argument(
        "data_dir", help="a folder with flights.parquet and the other tables"
    )
    report.add_argument(
        "--out-dir", help="where a job keeps its tables, models and checkpoint"
    )
    report.add_argument(
        "--every", help="keep a streaming job running, such as every '1 minute'"
    )
    report.add_argument("--save", help="also store the whole result as a table here")
    return parser
