"""Test quoted CSV parsing against Python and pandas. All files, valid or malformed, are synthetic."""

import bz2
import csv
import gzip
import io
import random
from collections import Counter
from datetime import date
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import col

from gatecast.dictionary import FIELDS, FIELD_NAMES
from gatecast.jobs.delay import run_delay_job
from gatecast.jobs.exploration import run_exploration_job
from gatecast.operators.frames import RowLimitExceededError, create_local_df
from gatecast.plans import experiments, exploration
from gatecast.sources.csv import NULL_MARKERS, CsvLines, read_csv
from gatecast.sources.dialect import Dialect
from gatecast.storage.shared import CHECKPOINT_DIR_KEY
from tests import made_up

MARKERS = ("", "NA", "N/A", "NULL")
REMARKS = [
    None,
    'late, "fog"',
    "late,\nfog, ice",
    "\n\n10,20,30\r\n gate B\\",
    "see\nArrDelay,b\n",
]


def to_csv_bytes(rows, **options) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, **options).writerows(rows)
    return buffer.getvalue().encode()


def parse_csv_text(text: str, sep: str = ",") -> list[list[str]]:
    return list(csv.reader(io.StringIO(text, newline=""), delimiter=sep))


def session_with_split_size(spark, split_bytes: int):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.files.maxPartitionNum", 3)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    return session


@pytest.fixture(scope="module")
def flights() -> list[dict]:
    edge_cases = made_up.generate_edge_case_tables()["flights"]
    return [
        flight | {"remark": REMARKS[flight["flight_id"] % 5]} for flight in edge_cases
    ]


@pytest.fixture(scope="module")
def exports(flights, tmp_path_factory) -> str:
    """Export the edge-case flights and remarks to CSV using four null markers and two line endings."""
    folder = tmp_path_factory.mktemp("exports")
    names = ("flight_id", "remark", *FIELD_NAMES)
    for index, marker in enumerate(MARKERS):
        rows = [
            [marker if f[n] is None else f[n] for n in names] for f in flights[index::4]
        ]
        header = ["flight_id", "Remark", *(f.header for f in FIELDS)]
        line_ending = "\r\n"[index % 2 :]
        (folder / f"{index}.csv").write_bytes(
            to_csv_bytes([header, *rows], lineterminator=line_ending)
        )
    return str(folder)


@pytest.mark.parametrize("sep", [",", "|"])
def test_field_splitting_matches_python_csv(spark, sep):
    rng = random.Random(1)
    dialect = Dialect(sep)
    line = col("line")
    lines = [
        "".join(rng.choices('""",,||a \\é🙂', k=rng.randint(1, 12)))
        for _ in range(3000)
    ]
    lines += ['"' + 'a""' * 200_000 + '"', '"a",' * 30_000]
    df = create_local_df(spark, zip(lines), "line string").repartition(2)
    quote_states = dialect.ends_in_quotes(line), dialect.ends_in_quotes(
        line, starts_in_quotes=True
    )
    original_limit = csv.field_size_limit(10**6)
    for text, opens_quote, stays_quoted, fields in df.select(
        line, *quote_states, dialect.fields(line)
    ).collect():
        assert [opens_quote, stays_quoted] == [
            len(parse_csv_text(f"{prefix}{text}\nx", sep)) == 1 for prefix in ("", '"')
        ]
        assert opens_quote or [fields] == parse_csv_text(text, sep)
    csv.field_size_limit(original_limit)


@pytest.mark.parametrize("split_bytes", [61, 1_000_000])
def test_records_stay_intact_across_input_splits(spark, tmp_path, split_bytes):
    rng = random.Random(2)
    tokens = ['"', '""', ",", "\n", "\n", "\r\n", "\r", "a b", "\\", "é"]
    expected = []
    for index in range(300):
        texts = ("".join(rng.choices(tokens, k=rng.randint(0, 6))) for _ in "ab")
        expected.append([f"n{index}", *texts])
    expected[70][1] = "many lines without a quote\n" * 40
    header = ["id", "a\nb", "c"]
    for index, line_ending in enumerate(["\n", "\r\n", "\r"]):
        content = to_csv_bytes(
            [header, *expected[index::5]], lineterminator=line_ending
        )
        (tmp_path / f"{index} +%.csv").write_bytes(
            b"\xef\xbb\xbf" + content.removesuffix(b"\n")
        )
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(to_csv_bytes([header, *expected[3::5]]))
    )
    reversed_rows = [row[::-1] for row in [header, *expected[4::5]]]
    (tmp_path / "back.csv").write_bytes(
        b"\n" + to_csv_bytes(reversed_rows, quoting=csv.QUOTE_ALL)
    )
    (tmp_path / "plain.csv").write_text('id,c\np,5" disk\n')

    actual = (
        read_csv(session_with_split_size(spark, split_bytes), str(tmp_path))
        .select(header)
        .collect()
    )
    rows = (
        tuple(text or None for text in row) for row in [*expected, ["p", "", '5" disk']]
    )
    assert Counter(map(tuple, actual)) == Counter(rows)


def test_compressed_split_can_contain_more_records_than_bytes(spark, tmp_path):
    rows = [(f"n{i // 5000}", f"late {i // 5000}" + "\nfog" * 9) for i in range(40_000)]
    content = bz2.compress(to_csv_bytes([("id", "remark"), *rows]), compresslevel=1)
    (tmp_path / "a.csv.bz2").write_bytes(content)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", len(content) // 7)
    actual = read_csv(session, str(tmp_path)).groupBy("id", "remark").count().collect()
    assert {row[:2]: row["count"] for row in actual} == Counter(rows)


def test_read_csv_matches_pandas(spark, tmp_path):
    remarks = [*REMARKS[1:], *NULL_MARKERS, " NA", '"']
    rows = [
        [text, i if i % 3 else "N/A", i / 4, i % 2 == 0]
        for i, text in enumerate(remarks)
    ]
    path = tmp_path / "a.csv"
    path.write_bytes(
        to_csv_bytes([["remark", "delay", "share", "flag"], *rows], delimiter=";")
    )
    actual = read_csv(spark, str(path), null_value=NULL_MARKERS, sep=";")
    assert [data_type for _, data_type in actual.dtypes] == [
        "string",
        "int",
        "double",
        "boolean",
    ]
    expected = pd.read_csv(path, sep=";").astype(object)
    assert actual.orderBy("share").collect() == [
        tuple(row) for row in expected.where(expected.notna(), None).to_numpy()
    ]


def test_schema_inference_for_edge_case_columns(spark, tmp_path):
    lines = [",a.b,a.b,when,mixed,none", "1,3000000000,2008-01-02,2008-01-02,1,"]
    (tmp_path / "a.csv").write_text(
        "\n".join([*lines, "2,7,2008-02-29,2008-01-02 03:04:05,true"])
    )
    actual = read_csv(spark, str(tmp_path))
    types = ["int", "bigint", "date", "timestamp", "string", "string"]
    assert actual.dtypes == list(
        zip(["_c0", "a.b", "a.b2", "when", "mixed", "none"], types)
    )
    assert actual.first()[:3] == (1, 3_000_000_000, date(2008, 1, 2))


def test_unterminated_quote_raises_with_file_name(spark, tmp_path):
    (tmp_path / "good.csv").write_text('ArrDelay,Remark\n1,"two\nlines"\n')
    (tmp_path / "cut off.csv").write_text(
        'ArrDelay,Remark\n1,"never closed\n' + "2,x\n" * 99
    )
    with pytest.raises(ValueError, match="cut off.csv ends inside a quoted field"):
        run_delay_job(session_with_split_size(spark, 100), str(tmp_path), 1)
    assert read_csv(spark, str(tmp_path), "delay int", quoting=False).count() == 102
    with pytest.raises(RowLimitExceededError):
        CsvLines.open(spark, str(tmp_path), max_files=1).records()


def test_stream_rejects_multiline_records(spark, tmp_path):
    (tmp_path / "a.csv").write_text('ArrDelay,Remark\n1,"two\nlines"\n')
    writer = CsvLines.watch(spark, str(tmp_path), "ArrDelay,Remark").text().writeStream
    with pytest.raises(Exception, match="a.csv has a line break in a quoted field"):
        writer.format("noop").trigger(availableNow=True).start().awaitTermination()


def test_export_round_trip_preserves_rows_and_types(spark, flights, exports):
    actual = (
        CsvLines.open(spark, exports)
        .flight_table(MARKERS)
        .orderBy("flight_id")
        .collect()
    )
    names = ("flight_id", "remark", *FIELD_NAMES)
    assert actual == [
        tuple(None if f[n] in MARKERS else f[n] for n in names) for f in flights
    ]


def test_delay_and_exploration_jobs_on_exports_match_table_results(
    spark, awkward_dir, exports, tmp_path
):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    checkpoints_before = set(checkpoint_dir.glob("*/*"))
    metrics = run_delay_job(spark, exports, 1, missing=MARKERS).first()
    trend = run_exploration_job(spark, exports, str(tmp_path)).first()
    assert set(checkpoint_dir.glob("*/*")) == checkpoints_before
    assert metrics[:] == pytest.approx(
        experiments.linear_accuracy(spark, awkward_dir).first()[:]
    )
    assert trend[:] == pytest.approx(
        exploration.trend_line(spark, awkward_dir).first()[:]
    )
