"""Test how often multiline CSV files are scanned. All files, valid or malformed, are synthetic."""

from collections import Counter

import pyarrow as pa
import pytest

from gatecast.sources import multiline
from gatecast.sources.csv import CsvLines, read_csv
from gatecast.sources.headers import RejectedFilesError
from tests.test_csv_records import session_with_split_size, parse_csv_text, to_csv_bytes


def get_bytes_read(spark) -> int:
    fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    return sum(stats.getBytesRead() for stats in fs_stats)


def test_multiline_records_are_detected_and_assembled_in_two_scans(spark, tmp_path):
    remark = "\n".join(['late, "fog" ' * 40, "", "10,20,30" * 50, "gate B"])
    content = to_csv_bytes([("ArrDelay", "Remark"), *[(7, remark)] * 20_000])
    (tmp_path / "a.csv").write_bytes(content)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", len(content) // 11)
    bytes_before = get_bytes_read(spark)
    df = CsvLines.open(session, str(tmp_path)).flight_table()
    assert df.groupBy("arr_delay", "Remark").count().collect() == [(7, remark, 20_000)]
    assert get_bytes_read(spark) - bytes_before < 2.5 * len(content)
    assert "Window" not in df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("split_bytes", [23, 100])
def test_splits_with_mispredicted_quote_state_are_reassembled(
    spark, tmp_path, split_bytes
):
    # A stray quote looks like a closing quote; one after a line break looks like an opening quote.
    records = [
        '1,5" disk',
        '2,"ends in a break\n"',
        '3,"' + "no quote\n" * 20 + 'here"',
        ",",
        "4",
    ]
    texts = [
        "\n".join(records * 9),
        "\n".join(records[1:2] * 30),
        '5,"two\nlines"\n\n' * 9,
    ]
    for index, text in enumerate(texts):
        (tmp_path / f"{index} %.csv").write_text(f"id,remark\n{text}")
    actual = read_csv(
        session_with_split_size(spark, split_bytes),
        str(tmp_path),
        "id string, remark string",
    )
    rows = ([*row, ""][:2] for text in texts for row in parse_csv_text(text) if row)
    expected = (tuple(field or None for field in row) for row in rows)
    assert Counter(map(tuple, actual.collect())) == Counter(expected)


def test_speculative_parsing_limits_record_size():
    def make_batch(text: bytes, opens_quote: bool) -> pa.RecordBatch:
        line = {
            "uri": "a.csv",
            "split": 0,
            "text": text,
            "opens": opens_quote,
            "stays": not opens_quote,
        }
        return pa.RecordBatch.from_pylist([line])

    batches = [
        make_batch(b'1,"never closed\n', True),
        *[make_batch(b"x" * 100_000 + b"\n", False)] * 100,
    ]
    assembled = pa.Table.from_batches(multiline._assemble_records(iter(batches), None))
    assert assembled.nbytes < 2_000_000
    assert assembled.select(["opens", "assumed"]).to_pylist()[-1] == {
        "opens": True,
        "assumed": None,
    }


def test_record_exceeding_speculative_limit_is_read_in_full(spark, tmp_path):
    rows = [(1, "short"), (2, ("x" * 99 + "\n") * 35_000), (3, "two\nlines")]
    (tmp_path / "a.csv").write_bytes(to_csv_bytes([("ArrDelay", "Remark"), *rows]))
    assert sorted(CsvLines.open(spark, str(tmp_path)).flight_table().collect()) == rows


def test_header_detection_ignores_lines_inside_quoted_fields(spark, tmp_path):
    (tmp_path / "a.csv").write_text('1,"see\nArrDelay,Remark\nabove"\n')
    with pytest.raises(RejectedFilesError, match="a.csv has no header"):
        CsvLines.open(spark, str(tmp_path)).records()
    (tmp_path / "b.csv").write_text(
        'ArrDelay,Remark\n1,"two\nlines"\n"a\nb",ArrDelay\n'
    )
    with pytest.raises(RejectedFilesError, match="b.csv has two different headers"):
        CsvLines.open(session_with_split_size(spark, 31), str(tmp_path)).records()
