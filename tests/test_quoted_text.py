"""Test that only selected columns are unquoted. All data, including bad records, is synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import transform

from gatecast.operators.frames import create_local_df
from gatecast.sources.csv import CsvLines
from gatecast.sources.dialect import Dialect
from tests.test_csv_records import parse_csv_text
from tests.test_quoted_batches import plan


@pytest.fixture
def export(spark, tmp_path) -> CsvLines:
    header = '"","ArrDelay","Origin","Dest","TailNum"'
    lines = [
        header,
        '"1","7","A,""B""","","NA"',
        '"1","7","A,""B""","","NA"',
        "",
        header,
    ]
    lines += ['"2",,5" x,"Y"z,""""', '"3"," 8"', '"4","9","a\nb",",",x,"surplus"']
    (tmp_path / "a.csv").write_text("\n".join(lines))
    (tmp_path / "b.csv").write_text("Dest,ArrDelay\nZ,NA\n")
    return CsvLines.open(spark, str(tmp_path))


def test_unquotes_only_selected_columns_once_each(export):
    for columns in (["line"], ["origin"], ["origin", "dest"]):
        assert plan(export.text().select(columns)).count('locate(", ') == len(
            set(columns) - {"line"}
        )


def test_handles_empty_short_duplicate_and_misquoted_records(export):
    actual = (
        export.text(["NA"]).select("arr_delay", "origin", "dest", "tail_num").collect()
    )
    assert Counter(map(tuple, actual)) == {
        ("7", 'A,"B"', None, None): 2,
        (None, '5" x', "Yz", '"'): 1,
        (" 8", None, None, None): 1,
        ("9", "a\nb", ",", "x"): 1,
        (None, None, "Z", None): 1,
    }


@pytest.mark.parametrize("sep", [",", "|"])
def test_unquoting_after_split_matches_python_csv_parser(spark, sep):
    rng, dialect = random.Random(1), Dialect(sep)
    lines = [
        "".join(rng.choices('""",,||a \\é🙂', k=rng.randint(1, 14)))
        for _ in range(9000)
    ]
    expected = {
        text: parse_csv_text(text, sep)[0]
        for text in lines
        if len(parse_csv_text(f"{text}\nx", sep)) == 2
    }
    expected['"' + 'a""' * 200_000 + f'{sep}"'] = ['a"' * 200_000 + sep]
    expected[f'"a"{sep}' * 30_000 + f'"\n{sep}"'] = ["a"] * 30_000 + [f"\n{sep}"]
    df = create_local_df(spark, zip(expected), "line string").repartition(2)
    quoted_fields = dialect.fields(df.line, keep_quotes=True)
    unquoted_fields = transform(quoted_fields, lambda field: dialect.unquoted(field))
    assert dict(df.select("line", unquoted_fields).collect()) == expected
