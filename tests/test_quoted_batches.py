"""Test that batch parsing of quoted records matches column expressions. All data is synthetic."""

import random

import pyarrow as pa
import pytest

from gatecast.dictionary import FIELDS, CSV_HEADER
from gatecast.functions.numbers import parse_integer
from gatecast.sources.csv import CsvLines, read_csv
from gatecast.sources.quoted import split_records
from tests.test_csv_records import parse_csv_text, to_csv_bytes


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("sep", [",", "|"])
def test_split_records_matches_python_csv_parser(sep):
    rng = random.Random(1)
    alphabet = '""",,||a \\é🙂'
    lines = ["".join(rng.choices(alphabet, k=rng.randint(1, 12))) for _ in range(9000)]
    complete_records = [
        line for line in lines if len(parse_csv_text(f"{line}\nx", sep)) == 2
    ]
    complete_records += ['"a\r\n\n"', '""', '""""', '"a",' * 30_000]
    expected = [parse_csv_text(line, sep)[0] for line in complete_records[:-1]]
    assert (
        split_records(pa.array(complete_records)[3:-1], sep).to_pylist() == expected[3:]
    )
    assert split_records(pa.array(complete_records[-1:]), ",").to_pylist() == [
        ["a"] * 30_000 + [""]
    ]
    assert split_records(pa.array(["", ""]), sep).to_pylist() == [[""], [""]]


def test_parses_integers_without_per_column_expressions(spark, tmp_path):
    boundaries = [
        sign * 2**bits + offset
        for sign in (1, -1)
        for bits in (31, 63)
        for offset in (-1, 0)
    ]
    texts = [
        *map(str, boundaries),
        " +7 ",
        "-0",
        "0" * 30 + "5",
        "9" * 30,
        "+-1",
        "1 2",
        "3\n",
        "4\t",
    ]
    texts += ["0x10", "1.0", "-", "٣", "NA", "", "-99"]
    rows = [
        ("text", "a", "b", "c"),
        *((f"<{text}>", text, text, "1,5") for text in texts),
    ]
    (tmp_path / "a.csv").write_bytes(to_csv_bytes(rows) + b"short\xff,1\n")
    result_df = read_csv(
        spark, str(tmp_path), "text string, a int, b bigint", null_value=["NA", "-99"]
    )
    reference_rows = [(f"<{text}>", None if text == "-99" else text) for text in texts]
    df = spark.createDataFrame(reference_rows, "t string, v string")
    expected = df.select(
        "t", parse_integer(df.v), parse_integer(df.v, "bigint")
    ).collect()
    assert sorted(result_df.collect()) == sorted([*expected, ("short�", 1, None)])
    assert "regexp_extract" not in plan(result_df) and "RLIKE" not in plan(result_df)


def test_validates_quoted_lines_without_per_field_expressions(spark, tmp_path):
    valid = ["7" if field.type == "int" else "a,\nb" for field in FIELDS]
    rows = [
        CSV_HEADER.split(","),
        valid,
        valid,
        ["NA", *valid[1:]],
        ["x", *valid[1:]],
        valid[1:],
        valid * 2,
    ]
    (tmp_path / "a.csv").write_bytes(to_csv_bytes(rows))
    csv = CsvLines.open(spark, str(tmp_path))
    validated_df = csv.of_files(csv.file_names()).checked()
    expected_counts = {"skipped": 1, "loaded": 3, "bad_number": 1, "bad_shape": 2}
    assert dict(validated_df.groupBy("verdict").count().collect()) == expected_counts
    loaded = validated_df.filter("verdict = 'loaded'").select(
        "flight_year", "origin", "flight_id"
    )
    loaded = loaded.collect()
    assert {row[:2] for row in loaded} == {(7, "a,\nb"), (None, "a,\nb")}
    assert len({row.flight_id for row in loaded}) == 3
    assert "regexp_extract" not in plan(validated_df) and "RLIKE" not in plan(
        validated_df
    )
