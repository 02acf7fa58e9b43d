"""Tests for jobs that read CSV files. All files, including malformed ones, are synthetic."""

import gzip
import random
from csv import QUOTE_ALL, writer
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from gatecast.dictionary import FIELDS, CSV_HEADER, FIELD_NAMES
from gatecast.jobs.arriving_files import IncrementalTrainingPipeline
from gatecast.jobs.delay import run_delay_job
from gatecast.jobs.exploration import run_exploration_job
from gatecast.jobs.ingest import IngestionStore, convert_to_flights
from gatecast.models.features import AIRPORT_FEATURES, NUMERIC_FEATURES
from gatecast.models.linear import LinearLearner
from gatecast.models.tuning import PARAM_GRID
from gatecast.operators.evaluation import regression_metrics, score
from gatecast.operators.prepare import build_model_table, to_training_schema
from gatecast.plans import experiments, experiments_sql, inputs, loading_sql
from gatecast.sources import ids
from gatecast.sources.csv import (
    DEFAULT_NULL_VALUE,
    NULL_MARKERS,
    CsvLines,
    read_csv,
    normalize_column_names,
)
from gatecast.storage.models import ModelStore
from gatecast.storage.tables import Table
from tests import brute_force, made_up
from tests.compare import assert_tables_equal, query
from tests.stops import stop_before_commit

RECORD = made_up.generate_flight(random.Random(0), gaps=0)


def write_csv(path: Path, *lines: str, header: str = CSV_HEADER) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([header, *lines]) + "\n")
    return str(path)


def read_labelled_lines(data_dir: str) -> pd.DataFrame:
    """Read the realistic archive's labelled lines. pandas parses its irregular numbers as Spark does."""
    lines = brute_force.read(data_dir, "flight_lines")
    fields = lines.line.str.split(",")
    for name in ("arr_delay", *AIRPORT_FEATURES.columns):
        text = fields.str[FIELD_NAMES.index(name)]
        is_categorical = name in AIRPORT_FEATURES.categorical
        lines[name] = (
            text.where(text != "")
            if is_categorical
            else pd.to_numeric(text, errors="coerce")
        )
    return brute_force.with_buckets(lines.dropna(subset="arr_delay"), "line")


@pytest.fixture(scope="module")
def awkward_files(awkward_dir, tmp_path_factory) -> str:
    """Write the edge-case lines to three files: plain, CRLF with a byte-order mark, and gzipped."""
    folder = tmp_path_factory.mktemp("files")
    lines = brute_force.read(awkward_dir, "flight_lines").line
    write_csv(folder / "plain.csv", *lines[0::3])
    (folder / "windows.csv").write_bytes(
        "\r\n".join([CSV_HEADER, *lines[1::3]]).encode("utf-8-sig")
    )
    compressed = gzip.compress("\n".join([CSV_HEADER, *lines[2::3]]).encode())
    (folder / "packed.csv.gz").write_bytes(compressed)
    return str(folder)


def test_inferred_types_depend_on_null_value(spark, tmp_path):
    path = write_csv(tmp_path / "a.csv", "1,NA,x", "2,7,", header="Id,Delay,Code")
    assert [t for _, t in read_csv(spark, path).dtypes] == ["int", "string", "string"]
    assert read_csv(spark, path, null_value=DEFAULT_NULL_VALUE).collect() == [
        (1, None, "x"),
        (2, 7, None),
    ]
    typed_df = read_csv(
        spark, path, "id bigint, delay double, code string", DEFAULT_NULL_VALUE
    )
    assert typed_df.collect()[1].asDict() == {"id": 2, "delay": 7.0, "code": None}


def test_end_to_end_metrics_with_inferred_schema(spark, tmp_path):
    train = [
        "AAA,XXX,-5,0,10",
        "AAA,YYY,10,10,20",
        "AAA,XXX,-11,-5,8",
        "BBB,YYY,26,30,12",
    ]
    incomplete = ["BBB,XXX,NA,NA,NA", "CCC,YYY,NA,15,14", "DDD,YYY,7,9,NA"]
    test = ["AAA,YYY,5,5,16", "BBB,XXX,14,20,10", "ZZZ,XXX,-4,0,12", ",YYY,39,40,20"]
    lines = [f"{line},1,{line in test}" for line in train + incomplete + test]
    header = "Origin,Dest,ArrDelay,DepDelay,TaxiOut,AirTime,held_out"
    raw_df = normalize_column_names(
        read_csv(spark, write_csv(tmp_path / "a.csv", *lines, header=header))
    )
    df = to_training_schema(build_model_table(raw_df))
    assert (df.count(), "air_time" in df.columns) == (9, False)

    model = LinearLearner(strength=0).fit(df.where("NOT held_out"), NUMERIC_FEATURES)
    scored_df = score(model, df.where("held_out"), NUMERIC_FEATURES.label)
    assert [row.prediction for row in scored_df.collect()] == pytest.approx(
        [3, 15, -4, 40]
    )
    expected = (4, 1.224745, 1, 0.994169, 280.25)
    assert tuple(regression_metrics(scored_df).first()) == pytest.approx(expected)
    airport_model = LinearLearner().fit(df.where("NOT held_out"), AIRPORT_FEATURES)
    assert airport_model.transform(df.where("held_out")).count() == 2


def test_conversion_writes_flights_table_without_overwriting(
    spark, awkward_dir, awkward_files, tmp_path
):
    convert_to_flights(CsvLines.open(spark, awkward_files), str(tmp_path))
    flights = inputs.flights(spark, str(tmp_path))
    assert flights.select("flight_id").distinct().count() == flights.count()
    expected = query(awkward_dir, loading_sql.TYPED_RECORDS).drop_columns("line_id")
    assert_tables_equal(flights.drop("flight_id"), expected)
    with pytest.raises(AnalysisException, match="already exists"):
        convert_to_flights(CsvLines.open(spark, awkward_files), str(tmp_path))


def test_single_value_widens_inferred_type(spark, tmp_path):
    lines = ["1,1,1,1,1,1,NA", "+2,2147483648, 2,9223372036854775808,2m,NA,,,surplus"]
    path = write_csv(tmp_path / "a.csv", *lines, "", header="ArrDelay,b,c,d,e,f,g,h")
    actual = CsvLines.open(spark, path).infer_types().orderBy("column_no").collect()
    types_with_na = [
        "int",
        "bigint",
        "double",
        "double",
        "string",
        "int",
        "string",
        "string",
    ]
    assert [row.type_with_na for row in actual] == types_with_na
    assert [row.type_as_read for row in actual] == [
        *types_with_na[:5],
        "string",
        "string",
        "string",
    ]
    assert [row.column_name for row in actual] == ["ArrDelay", *"bcdefgh"]


def test_metrics_from_files_match_archive(spark, awkward_dir, awkward_files):
    from_files = run_delay_job(spark, awkward_files, 1, use_airports=True).first()
    from_archive = experiments.delay_job_linear_airports(spark, awkward_dir).first()
    assert tuple(from_files) == pytest.approx(tuple(from_archive), rel=1e-9)


def test_columns_are_resolved_by_header_name(spark, tmp_path):
    lines = [f"{t},x,{3 * d + t},{d}" for d in range(30) for t in range(10)]
    path = write_csv(
        tmp_path / "a.csv", *lines, header="TaxiOut,Remark,ArrDelay,DepDelay"
    )
    assert (
        run_delay_job(spark, path, 1, model_dir=str(tmp_path / "model")).first().r2
        > 0.999
    )
    slopes = ModelStore(spark, str(tmp_path / "model")).load().slopes
    assert slopes == pytest.approx({"dep_delay": 3, "taxi_out": 1}, abs=0.01)
    with pytest.raises(ValueError, match="a.csv has no column Origin"):
        run_delay_job(spark, path, 1, use_airports=True)


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    malformed = ["ArrDelay,DepDelay,TaxiOut,", "ArrDelay,Dep", "ArrDelay was resent"]
    write_csv(
        tmp_path / "a.csv", "1,2,3", *malformed, header="ArrDelay,DepDelay,TaxiOut"
    )
    quoted = ['"1","a, ""b""","3","1","2"', '2,,3,"1"', '"3","two\nlines"']
    write_csv(
        tmp_path / "b.csv",
        *quoted,
        header='"","TailNum","TaxiOut","ArrDelay","DepDelay"',
    )
    records = CsvLines.open(spark, str(tmp_path)).typed()
    actual = records.dropna(subset="taxi_out").select(
        "arr_delay", *NUMERIC_FEATURES.numeric, "tail_num"
    )
    assert set(actual.collect()) == {
        (1, 2, 3, None),
        (1, 2, 3, 'a, "b"'),
        (1, None, 3, None),
    }
    assert records.count() == 7


@pytest.mark.parametrize(
    ("lines", "problem"),
    [
        (["delay,late,taxi", "1,2,3"], "b.csv has no header"),
        ([made_up.to_csv_line(RECORD)], "b.csv has no header"),
        (["ArrDelay,DepDelay", "1,2"], "b.csv has no column TaxiOut"),
        ([CSV_HEADER, '"3","unclosed'], "b.csv ends inside a quoted field"),
        ([CSV_HEADER, "TaxiOut,ArrDelay,DepDelay"], "b.csv has two different headers"),
    ],
)
def test_invalid_file_raises_with_file_name(spark, tmp_path, lines, problem):
    write_csv(tmp_path / "a.csv", made_up.to_csv_line(RECORD))
    write_csv(tmp_path / "b.csv", *lines[1:], header=lines[0])
    with pytest.raises(ValueError, match=problem):
        run_delay_job(spark, str(tmp_path), 1)


def test_quoted_and_indexed_exports_match_table_metrics(spark, awkward_dir, tmp_path):
    flights = made_up.generate_edge_case_tables()["flights"]
    headers = ["flight_id", *(field.header for field in FIELDS)]
    with open(tmp_path / "numbered.csv", "w") as indexed_file, open(
        tmp_path / "back.csv", "w"
    ) as reversed_file:
        rows = [
            [row.get(name) for name in ("flight_id", *FIELD_NAMES)] for row in flights
        ]
        indexed_rows = ([index, *row] for index, row in enumerate(rows[::2]))
        writer(indexed_file, quoting=QUOTE_ALL).writerows(
            [["", *headers], *indexed_rows]
        )
        writer(reversed_file).writerows(row[::-1] for row in [headers, *rows[1::2]])
    expected = experiments.linear_accuracy(spark, awkward_dir).first()
    assert tuple(run_delay_job(spark, str(tmp_path), 1).first()) == pytest.approx(
        tuple(expected)
    )


def test_null_markers_parse_as_null_unless_overridden(spark, tmp_path):
    values = [*NULL_MARKERS, " NA", "?", "7"]
    path = write_csv(
        tmp_path / "a.csv", *(f"{v},{v}" for v in values), header="ArrDelay,Origin"
    )
    files = CsvLines.open(spark, path)
    origins = files.text(NULL_MARKERS).dropna(subset="origin").select("origin")
    assert origins.collect() == [(" NA",), ("?",), ("7",)]
    assert files.count_values(["?", "7"]).orderBy("column_name").first()[1:] == (
        2,
        2,
        0,
        19,
        None,
    )


@pytest.mark.parametrize("technique", [0, 4, -1, True, "1", None])
def test_invalid_technique_is_rejected(spark, technique):
    with pytest.raises(ValueError, match="technique"):
        run_delay_job(spark, "never read", technique)


def test_linear_job_with_airports_refits_best_candidate(spark, data_dir):
    lines = read_labelled_lines(data_dir)
    train = lines[lines.outer < 70]
    test = lines[lines.outer >= 70]

    def validation_rmse(params: tuple) -> float:
        model = brute_force.fit(train[train.inner < 70], AIRPORT_FEATURES, *params)
        return model.rmse(
            brute_force.filter_scorable(
                train[train.inner >= 70], AIRPORT_FEATURES, model.codes
            )
        )

    best_params = min(
        ((s.strength, s.fit_intercept, s.penalty) for s in PARAM_GRID),
        key=validation_rmse,
    )
    model = brute_force.fit(train, AIRPORT_FEATURES, *best_params)
    expected = model.accuracy(
        brute_force.filter_scorable(test, AIRPORT_FEATURES, model.codes)
    )
    actual = experiments.delay_job_linear_airports(spark, data_dir).first()
    assert tuple(actual) == pytest.approx(expected, rel=1e-5)


def test_linear_job_allows_constant_feature_to_replace_intercept(spark, tmp_path):
    rng, records = random.Random(5), []
    while len(records) < 400:
        delay = rng.randrange(60)
        taxi = rng.choice([15, 15, 30])
        label = delay + taxi + rng.randrange(3)
        line = made_up.to_csv_line(
            RECORD | {"dep_delay": delay, "taxi_out": taxi, "arr_delay": label}
        )
        outer, inner = (
            brute_force.hash_buckets(seed, [line])[0] for seed in (12345, 12346)
        )
        # Taxi time varies only in validation and test rows, so a no-intercept model can be selected.
        if taxi == 15 or max(outer, inner) >= 70:
            records.append(
                {"line_id": len(records), "file_name": "a.csv", "line": line}
            )
    made_up.write_tables(tmp_path, {"flight_lines": records})
    actual = run_delay_job(
        spark,
        inputs.get_csv_lines_path(str(tmp_path)),
        1,
        model_dir=f"{tmp_path}/model",
    )
    assert_tables_equal(
        actual, query(str(tmp_path), experiments_sql.TUNED_LINEAR_ACCURACY_FROM_CSV)
    )
    assert ModelStore(spark, f"{tmp_path}/model").load().intercept == 0


@pytest.mark.parametrize(
    ("job", "features"),
    [
        (experiments.delay_job_forest_numeric, NUMERIC_FEATURES),
        (experiments.delay_job_forest_airports, AIRPORT_FEATURES),
        (experiments.delay_job_boosted_numeric, NUMERIC_FEATURES),
        (experiments.delay_job_boosted_airports, AIRPORT_FEATURES),
    ],
    ids=["forest", "forest with airports", "boosted", "boosted with airports"],
)
def test_tree_jobs_outperform_mean_baseline_on_test_set(spark, data_dir, job, features):
    lines = read_labelled_lines(data_dir)
    train = lines[lines.outer < 70]
    codes = brute_force.get_known_codes(train, features)
    labels = brute_force.filter_scorable(
        lines[lines.outer >= 70], features, codes
    ).arr_delay
    metrics = job(spark, data_dir).first()
    assert metrics.n == len(labels)
    assert metrics.r2 == pytest.approx(1 - metrics.rmse**2 / labels.var(ddof=0))
    assert metrics.mae < 0.75 * brute_force.mean_baseline_mae(lines, features, labels)


@pytest.mark.parametrize("technique", [1, 2, 3])
def test_header_only_file_returns_null_metrics(spark, tmp_path, technique):
    metrics = run_delay_job(
        spark, write_csv(tmp_path / "a.csv"), technique, use_airports=True
    )
    assert metrics.collect() == [(0, None, None, None, None)]


def test_exploration_job_writes_plot_data(spark, awkward_files, tmp_path):
    trend = run_exploration_job(spark, awkward_files, str(tmp_path)).first()
    points = Table(spark, f"{tmp_path}/cloud").read().toPandas()
    band = Table(spark, f"{tmp_path}/band").read().toPandas()
    assert points.n.sum() == trend.n > 4000
    assert (band.x.min(), band.x.max(), len(band)) == (trend.x_min, trend.x_max, 100)
    assert list(band.fit) == pytest.approx(list(trend.intercept + trend.slope * band.x))
    assert ((band.lower < band.fit) & (band.fit < band.upper)).all()


def test_ingest_partitions_by_year_and_quarantines_with_reason(spark, tmp_path):
    truncated = "2008,1,2"
    bad_number = made_up.to_csv_line(RECORD, taxi_in="7.0")
    valid_lines = [
        made_up.to_csv_line(RECORD, flight_year=year)
        for year in ("2007", "2008", "2008", "NA")
    ]
    store = IngestionStore(spark, str(tmp_path / "table"))
    path = write_csv(tmp_path / "a b+.csv", *valid_lines, truncated, bad_number, " ")
    store.load(CsvLines.open(spark, path, root=str(tmp_path)))
    assert store.report().collect() == [("a b+.csv", 8, 2, 1, 1, 4, 4)]
    assert set(store.quarantine().collect()) == {
        ("a b+.csv", truncated, "bad_shape"),
        ("a b+.csv", bad_number, "bad_number"),
    }
    by_year = store.flights().groupBy("flight_year").count()
    assert dict(by_year.collect()) == {2007: 1, 2008: 2, None: 1}
    (stored_row,) = (
        store.flights().where(col("flight_year") == 2007).select(*FIELD_NAMES).collect()
    )
    assert stored_row.asDict() == RECORD | {"flight_year": 2007}
    assert len(list(tmp_path.glob("table/lines/*/verdict=loaded/flight_year=*"))) == 3


def test_reloading_file_replaces_its_rows_even_after_interruption(spark, tmp_path):
    def make_batch(folder: str, **years_by_file: list[str]) -> CsvLines:
        for name, years in years_by_file.items():
            lines = (made_up.to_csv_line(RECORD, flight_year=year) for year in years)
            write_csv(tmp_path / folder / name, *lines)
        return CsvLines.open(spark, str(tmp_path / folder), root=str(tmp_path / folder))

    def get_stored_rows() -> list[tuple]:
        return sorted(store.flights().select("file_name", "flight_year").collect())

    store = IngestionStore(spark, str(tmp_path / "table"))
    store.load(make_batch("first", a=["2001", "2002", "bad"], b=["2002"], c=["2003"]))
    before = get_stored_rows()
    corrected = make_batch("second", a=["2005"], c=[])
    for step in ("lines", "ledger"):
        with stop_before_commit(step):
            store.load(corrected)
        assert get_stored_rows() == before
    store.load(corrected)
    assert get_stored_rows() == [("a", 2005), ("b", 2002)]
    assert store.quarantine().isEmpty()
    assert dict(store.report().select("file_name", "loaded").collect()) == {
        "a": 1,
        "b": 1,
        "c": 0,
    }

    store.load_new(make_batch("third", a=["1999"], d=["2008"]))
    assert get_stored_rows() == [("a", 2005), ("b", 2002), ("d", 2008)]


def test_interrupted_load_resumes_without_rereading_committed_files(spark, tmp_path):
    inbox = tmp_path / "inbox"
    line = made_up.to_csv_line(RECORD)
    write_csv(inbox / "b 1.csv", line, line)
    write_csv(inbox / "c%20.csv", line, line, line)
    (inbox / "a.csv.gz").write_bytes(gzip.compress(f"{CSV_HEADER}\n{line}\n".encode()))
    store = IngestionStore(spark, str(tmp_path / "table"))
    with stop_before_commit("ledger", after=1):
        store.load_new(CsvLines.open(spark, str(inbox), str(inbox)), files_per_load=1)
    assert store.flights().count() == 1

    (inbox / "a.csv.gz").write_text("reading this would fail")
    store.load_new(CsvLines.open(spark, str(inbox), str(inbox)), files_per_load=1)
    by_file = store.flights().groupBy("file_name").count()
    assert dict(by_file.collect()) == {"a.csv.gz": 1, "b 1.csv": 2, "c%20.csv": 3}


def test_ingest_tracks_same_named_files_across_folders_and_empty_files(spark, tmp_path):
    line = made_up.to_csv_line(RECORD)
    store = IngestionStore(spark, str(tmp_path / "table"))
    first_path = write_csv(tmp_path / "2007" / "part-0.csv", line)
    second_path = write_csv(tmp_path / "2008" / "part-0.csv", line, line)
    (empty_path := tmp_path / "2008" / "empty.csv").touch()
    for year in ("2007", "2008"):
        store.load_new(CsvLines.open(spark, str(tmp_path / year)))
    store.load(CsvLines.open(spark, write_csv(Path(first_path), line, line, line)))
    assert dict(store.flights().groupBy("file_name").count().collect()) == {
        first_path: 3,
        second_path: 2,
    }
    n_lines = dict(store.report().select("file_name", "n_lines").collect())
    assert n_lines == {first_path: 4, second_path: 3, str(empty_path): 0}


def test_ids_are_independent_of_input_splits_and_load_method(
    spark, awkward_files, tmp_path
):
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "30000")
    converted = []
    for session in (spark, small_split_session):
        convert_to_flights(
            CsvLines.open(session, awkward_files), f"{tmp_path}/{len(converted)}"
        )
        converted.append(
            set(inputs.flights(spark, f"{tmp_path}/{len(converted)}").collect())
        )
    store = IngestionStore(small_split_session, f"{tmp_path}/table")
    store.load(CsvLines.open(small_split_session, awkward_files))
    ingested = set(store.flights().drop("file_name").collect())
    assert len(ingested) > 3000 and ingested < converted[0] == converted[1]


def test_reloading_file_replaces_stored_flights_even_after_interruption(
    spark, tmp_path
):
    def make_batch(name: str, *delays: int) -> CsvLines:
        lines = (made_up.to_csv_line(RECORD, arr_delay=str(delay)) for delay in delays)
        return CsvLines.open(spark, write_csv(tmp_path / "inbox" / name, *lines))

    pipeline = IncrementalTrainingPipeline(spark, f"{tmp_path}/job")
    pipeline.accept(make_batch("a.csv", 1, 1, 2))
    with stop_before_commit("delivered"):
        pipeline.accept(make_batch("b.csv", 3, 4))
    pipeline.files.load(make_batch("b.csv", 5))
    pipeline.accept(make_batch("a.csv", 1, 6))
    assert sorted(row.arr_delay for row in pipeline.store.read().collect()) == [1, 5, 6]


def test_id_collision_assigns_unused_id_and_preserves_existing_ids(
    spark, tmp_path, monkeypatch
):
    def make_batch(name: str, count: int) -> CsvLines:
        lines = [made_up.to_csv_line(RECORD)] * count
        return CsvLines.open(
            spark, write_csv(tmp_path / "inbox" / name, *lines), str(tmp_path)
        )

    def get_flight_ids(name: str) -> set[int]:
        return {
            row.flight_id for row in store.flights().collect() if name in row.file_name
        }

    # Limit these lines to sixteen possible IDs, four of which are already reserved.
    monkeypatch.setattr(ids, "_HASH_BITS", 4)
    (bucket,) = brute_force.hash_buckets(12345, [made_up.to_csv_line(RECORD)])
    reserved_ids = spark.range(4).select(
        (col("id") * 100 + int(bucket)).alias("flight_id")
    )
    store = IngestionStore(spark, f"{tmp_path}/table")
    store.load(make_batch("a.csv", 3), reserved_ids)
    first_ids = get_flight_ids("a.csv")
    store.load(second_batch := make_batch("b.csv", 3), reserved_ids)
    store.load(make_batch("a.csv", 3), reserved_ids)
    all_ids = first_ids | get_flight_ids("b.csv")
    assert get_flight_ids("a.csv") == first_ids and len(all_ids) == 6
    assert all_ids <= {100 * slot + bucket for slot in range(4, 16)}
    assert store.lines.read().dropna(subset=ids.MOVED_FROM).count() > 0
    assert {
        row.flight_id for row in store.ids_of(second_batch.records()).collect()
    } == all_ids - first_ids


def test_end_to_end_ingestion_and_prediction(spark, awkward_dir):
    actual = (
        experiments.files_to_model_job(spark, awkward_dir)
        .toPandas()
        .sort_values("line_id")
    )
    typed = query(awkward_dir, loading_sql.TYPED_RECORDS).to_pandas()
    lines = brute_force.read(awkward_dir, "flight_lines").merge(typed)
    rows = brute_force.with_buckets(actual[["line_id"]].merge(lines), "line")
    n_loaded = sum(
        query(awkward_dir, loading_sql.LINE_COUNTS_BY_STATUS)["loaded"].to_pylist()
    )
    assert (
        actual.flight_id.nunique()
        == actual.line_id.nunique()
        == len(actual)
        == n_loaded
    )
    assert list(actual.side == "train") == list(rows.outer < 70)
    assert list(actual.label) == pytest.approx(list(rows.arr_delay), nan_ok=True)
    expected = brute_force.fit(rows[rows.outer < 70], NUMERIC_FEATURES).predict(rows)
    assert list(actual.prediction) == pytest.approx(list(expected), nan_ok=True)
