"""Test the physical plan properties that let reports scale to large tables."""

import re

import pytest
from pyspark.sql.functions import col

from gatecast.jobs.delay import parse_labelled_records
from gatecast.jobs.ingest import IngestionStore
from gatecast.models.features import NUMERIC_FEATURES
from gatecast.plans import evaluation, exploration, inputs, linear, loading, preparation


@pytest.fixture
def plan_of(capsys):
    def get_final_plan(df) -> str:
        """Run the query and return the final adaptive plan's tree and operator details."""
        df.collect()
        df.explain("formatted")
        tree, _, details = capsys.readouterr().out.partition("\n\n")
        tree = tree.partition("== Initial Plan ==")[0]
        executed_ids = set(re.findall(r"\((\d+)\)", tree))
        sections = re.split(r"\n\n+(?=\(\d+\) )", "\n\n" + details.strip())
        return "\n".join(
            [tree, *(s for s in sections if s and s[1 : s.index(")")] in executed_ids)]
        )

    return get_final_plan


def get_scanned_columns(plan: str) -> list[set[str]]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return [
        {column.split(":")[0] for column in schema.split(",")} for schema in schemas
    ]


@pytest.mark.parametrize(
    ("report", "columns"),
    [
        (evaluation.score_holdout, {"flight_id", "arr_delay", "dep_delay", "taxi_out"}),
        (evaluation.regression_metrics, {"flight_year", "arr_delay", "dep_delay"}),
        (exploration.scatter_density, {"arr_delay", "distance"}),
        (linear.yearly_backtest, {"flight_year", "arr_delay", "dep_delay", "taxi_out"}),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_scan_prunes_columns_and_pushes_down_filters(
    spark, awkward_dir, plan_of, report, columns
):
    plan = plan_of(report(spark, awkward_dir))
    assert get_scanned_columns(plan) == [columns]
    assert re.search(r"PushedFilters: .*IsNotNull\(arr_delay\)", plan)


@pytest.mark.parametrize(
    "report",
    [
        evaluation.score_holdout,
        loading.csv_read_typed,
        preparation.one_hot_airports,
        preparation.assemble_airport_features,
    ],
    ids=lambda report: report.__name__,
)
def test_row_level_reports_avoid_shuffles_and_python_udfs(
    spark, awkward_dir, plan_of, report
):
    assert not re.search("Exchange|Python|Arrow", plan_of(report(spark, awkward_dir)))


def test_exact_quartiles_scan_once(spark, awkward_dir, plan_of):
    assert (
        len(
            get_scanned_columns(
                plan_of(exploration.describe_numeric(spark, awkward_dir))
            )
        )
        == 1
    )


def test_worst_forecasts_apply_window_group_limit_before_shuffle(
    spark, awkward_dir, plan_of
):
    plan = plan_of(evaluation.worst_forecasts_per_origin(spark, awkward_dir))
    assert re.search(r"row_number\(\), 10, Partial", plan)


def test_splits_each_line_and_parses_each_number_once(spark, awkward_dir, plan_of):
    plan = plan_of(
        parse_labelled_records(
            inputs.load_csv_lines(spark, awkward_dir), NUMERIC_FEATURES
        )
    )
    assert (plan.count("split("), plan.count("RLIKE(")) == (1, 3)
    assert get_scanned_columns(plan) == [{"line"}]


def test_year_filter_prunes_partitions(spark, awkward_dir, plan_of, tmp_path):
    store = IngestionStore(spark, str(tmp_path))
    store.load(inputs.load_csv_lines(spark, awkward_dir))
    plan = plan_of(store.flights().filter(col("flight_year") == 2004))
    assert re.search(r"PartitionFilters: .*flight_year#\d+ = 2004", plan)


def test_reading_revised_flights_shuffles_only_changed_keys(
    spark, awkward_dir, plan_of
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = plan_of(loading.merge_revisions(session, awkward_dir))
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert "Bucketed: true" in plan and "Broadcast" not in plan
    assert [re.sub(r"#\w+", "", columns) for columns in shuffle_inputs] == ["flight_id"]
