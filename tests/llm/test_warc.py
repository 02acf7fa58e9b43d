"""Tests for WARC format compliance and lossless round trips, using synthetic pages and corruption."""

import random
import struct
import tracemalloc
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import pytest
import zstandard

from gatecast.llm import warc
from gatecast.llm.stored_bytes import StoredBytes
from gatecast.llm.warc import (
    CompressionConfig,
    fetch_pages,
    fetch_records,
    read_pages,
    read_warc,
    resolve_revisits,
    write_warc,
)
from gatecast.llm.warc_frames import EMPTY_FRAME, read_archive, read_at
from gatecast.llm.warc_records import Page, build_page_record
from gatecast.operators.frames import create_local_df
from tests.llm import made_up

DATE = "2020-01-02T03:04:05Z"
TEMPLATE = f"<html><nav>{made_up.generate_prose(0, 200)}</nav><p>{{}}</p></html>"
EDGE_CASE_URLS = [
    None,
    "",
    " padded ",
    "http://example.org/é 🙂",
    "x\r\nWARC-Type: revisit\r\n\r\n",
]
NESTED_RECORD = build_page_record(
    Page(1, "http://example.org/"), b"a record in a page", DATE
).decode()


def table(spark, rows):
    return create_local_df(
        spark, rows, "page_id long, url string, html string"
    ).repartition(3)


def read_record_types(spark, archive_dir) -> dict:
    records_df = resolve_revisits(read_warc(spark, str(archive_dir), payloads=False))
    return {
        row.page_id: (row.record_type, row.refers_to) for row in records_df.collect()
    }


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory) -> Path:
    """Write archives of 600 pages that share a template, a third of them with identical content."""
    archive_dir = tmp_path_factory.mktemp("site") / "archives"
    texts = (made_up.generate_prose(i if i % 3 else -1000, 20) for i in range(600))
    rows = [
        (i, f"http://example.org/{i}", TEMPLATE.format(text))
        for i, text in enumerate(texts)
    ]
    captured_at = datetime(2020, 1, 2, 3, 4, 5, tzinfo=UTC)
    compression = CompressionConfig(archive_bytes=20_000)
    write_warc(
        table(spark, rows),
        str(archive_dir),
        captured=captured_at,
        compression=compression,
    )
    return archive_dir


def test_edge_case_pages_round_trip(spark, tmp_path):
    texts = [
        *made_up.EDGE_CASE_TEXTS,
        NESTED_RECORD,
        "\ufeffmarked",
        made_up.generate_prose(1, 100_000),
    ] * 2
    rows = [
        (i - 3, EDGE_CASE_URLS[i % len(EDGE_CASE_URLS)], html)
        for i, html in enumerate(texts)
    ]
    rows += [
        rows[5],
        rows[20],
        (None, "http://example.org/", "one"),
        (4, None, "another 4"),
    ]
    pages_df = made_up.with_extra_columns(
        table(spark, rows), ["payload", "content", "original", "n"]
    )
    write_warc(pages_df, f"{tmp_path}/out")
    actual = read_pages(spark, f"{tmp_path}/out").collect()
    assert Counter(map(tuple, actual)) == Counter(
        (i, url, html or "") for i, url, html in rows
    )


def test_duplicates_become_revisits_of_lowest_page_id(spark, site):
    expected = {
        i: ("revisit", 0) if i and i % 3 == 0 else ("response", None)
        for i in range(600)
    }
    assert read_record_types(spark, site) == expected


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(4, "a", "é"), (3, "b", "é"), (2, "c", "e"), (1, "d", "e")]
    write_warc(table(spark, rows), f"{tmp_path}/out", min_revisit_bytes=2)
    responses = dict.fromkeys([1, 2, 3], ("response", None))
    assert read_record_types(spark, tmp_path) == responses | {4: ("revisit", 3)}


def test_records_decompress_independently_with_archive_dictionary(spark, site):
    records = read_warc(spark, str(site)).collect()
    size_with_dict = 0
    size_without_dict = 0
    archives = {path.name: path.read_bytes() for path in site.glob("*.warc.zst")}
    assert len(archives) == sum(row.record_type == "warcinfo" for row in records) > 3
    assert len({row.record_id for row in records}) == len(records)
    for row in records:
        content = archives[row.archive.rpartition("/")[2]]
        magic, dict_size = struct.unpack_from("<II", content)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + dict_size])
        )
        frame = content[row.offset : row.offset + row.length]
        frame_params = zstandard.get_frame_parameters(frame)
        assert magic == 0x184D2A5D and frame_params.has_checksum
        assert frame_params.dict_id == dictionary.dict_id() != 0
        record = zstandard.ZstdDecompressor(dictionary).decompress(frame)
        assert record.startswith(
            f"WARC/1.1\r\nWARC-Type: {row.record_type}\r\n".encode()
        )
        assert record.endswith((row.payload or b"") + b"\r\n\r\n") and row.date == DATE
        size_with_dict = size_with_dict + len(frame)
        size_without_dict = size_without_dict + len(zstandard.compress(record))
    assert size_with_dict < size_without_dict / 2


@pytest.mark.parametrize("damage", ["cut", "flipped"])
def test_corrupt_archive_raises_with_file_name(spark, site, tmp_path, damage):
    content = bytearray(next(site.glob("*.warc.zst")).read_bytes())
    content[-30:] = (
        b"" if damage == "cut" else bytes([content[-30] ^ 1]) + content[-29:]
    )
    (tmp_path / "bad.warc.zst").write_bytes(content)
    with pytest.raises(Exception, match="bad.warc.zst is damaged"):
        read_warc(spark, str(tmp_path)).collect()


def test_block_reads_match_whole_file_reads(spark, site, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "_BYTES_PER_SCAN", 100)
    file_sizes = sorted(
        (tmp_path / f"{i} 50% #é?.warc.zst").write_bytes(path.read_bytes())
        for i, path in enumerate(site.glob("*.warc.zst"))
    )
    whole_file_rows, mixed_rows, block_rows = (
        sorted(read_warc(spark, str(tmp_path), whole_bytes=limit).collect())
        for limit in (file_sizes[-1], file_sizes[0], 0)
    )
    assert whole_file_rows == mixed_rows == block_rows and len(
        whole_file_rows
    ) == 600 + len(file_sizes)


def test_reads_archive_larger_than_spark_binary_limit(spark, tmp_path):
    frame = zstandard.compress(build_page_record(Page(9, "a"), b"far apart", DATE))
    skip_bytes = 3 << 30
    with open(tmp_path / "sparse.warc.zst", "wb") as archive:
        archive.write(frame + EMPTY_FRAME[:4] + struct.pack("<I", skip_bytes))
        offset = archive.seek(skip_bytes, 1)
        archive.write(frame)
    records_df = read_warc(spark, str(tmp_path))
    for df in (records_df, fetch_records(records_df)):
        actual = sorted(df.select("offset", "payload").collect())
        assert actual == [(0, b"far apart"), (offset, b"far apart")]


def test_block_reads_do_not_load_whole_file_into_memory(tmp_path):
    record = build_page_record(Page(1, "a"), random.Random(0).randbytes(100_000), DATE)
    (tmp_path / "large").write_bytes(zstandard.compress(record) * 400)
    tracemalloc.start()
    with StoredBytes(f"file:{tmp_path}/large", 1 << 20) as content:
        record_count = sum(1 for _ in read_archive("large", content))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert record_count == 400 and peak_bytes < len(content) / 8


def test_fetch_pages_succeeds_when_unrelated_records_are_corrupt(spark, site, tmp_path):
    for path in site.glob("*.warc.zst"):
        (tmp_path / path.name).write_bytes(path.read_bytes())
    read_warc(spark, str(tmp_path), payloads=False).write.parquet(f"{tmp_path}/index")
    index_df = spark.read.parquet(f"{tmp_path}/index")
    condition = "page_id IN (3, 7, 300, 599)"
    for row in index_df.filter(f"page_id > 0 AND NOT {condition}").collect():
        with open(row.archive.removeprefix("file:"), "r+b") as archive:
            archive.seek(row.offset)
            archive.write(bytes(row.length))
    requested_df = index_df.filter(condition)
    expected_df = read_pages(spark, str(site)).filter(condition)
    actual = fetch_pages(index_df, requested_df.union(requested_df)).collect()
    assert sorted(actual) == sorted(expected_df.collect()) and len(actual) == 4
    null_locations_df = create_local_df(
        spark, [(None, 0), ("file:/none", None)], "archive string, offset long"
    )
    assert fetch_records(null_locations_df).collect() == []


@pytest.mark.parametrize("offset", [-1, 0, 11, 10**9])
def test_invalid_offset_raises_with_archive_name_and_offset(site, offset):
    content = memoryview(next(site.glob("*.warc.zst")).read_bytes())
    with pytest.raises(ValueError, match=f"^some .* at byte {offset}"):
        list(read_at("some", content, [offset]))


def test_reads_multi_frame_record_without_dictionary():
    record = build_page_record(Page(9, "http://example.org/"), b"some payload", DATE)
    content = b"".join(
        zstandard.compress(record[start : start + 99])
        for start in range(0, len(record), 99)
    )
    ((offset, length, parsed),) = read_archive("other", memoryview(content))
    assert (offset, length, parsed.page_id, parsed.payload) == (
        0,
        len(content),
        9,
        b"some payload",
    )
    tampered = zstandard.compress(record.replace(b"some", b"same"))
    with pytest.raises(ValueError, match="stated digest"):
        list(read_archive("other", memoryview(tampered)))


def test_interrupted_write_exposes_no_pages_and_can_be_retried(spark, tmp_path):
    def rename_first_then_fail(spark, rename, names):
        rename(names[0])
        raise OSError("stopped for the test")

    rows = [
        (i, f"http://example.org/{i}", made_up.generate_prose(i, 20)) for i in range(30)
    ]
    with patch.object(warc, "concurrently", rename_first_then_fail):
        with pytest.raises(OSError, match="stopped for the test"):
            write_warc(table(spark, rows), f"{tmp_path}/out")
    assert read_pages(spark, str(tmp_path)).collect() == []
    write_warc(table(spark, rows), f"{tmp_path}/out/")
    assert sorted(read_pages(spark, str(tmp_path)).collect()) == rows


def test_empty_input_round_trips_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    write_warc(table(spark, []), f"{tmp_path}/out")
    assert read_pages(spark, f"{tmp_path}/out").collect() == []
    with pytest.raises(Exception, match="already exists"):
        write_warc(table(spark, []), f"{tmp_path}/out")
