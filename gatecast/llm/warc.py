"""Read and write web pages as dictionary-compressed WARC files.

Input DataFrames have ``page_id``, ``url`` and ``html`` columns; other columns are ignored. Each
task compresses its partition into complete files, which Spark's built-in writer commits. This
works on any file system, and executor loss cannot leave partial or duplicate archives.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    isnotnull,
    lit,
    pmod,
    sha2,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gatecast.llm.columns import null_to_empty
from gatecast.llm.stored_bytes import StoredBytes
from gatecast.llm.warc_frames import (
    EMPTY_FRAME,
    LocatedRecord,
    read_archive,
    read_at,
    train_dictionary,
    write_archives,
)
from gatecast.llm.warc_records import (
    RESPONSE,
    REVISIT,
    Page,
    build_warcinfo_record,
    build_page_record,
)
from gatecast.operators.joins import lookup_join
from gatecast.session import concurrently
from gatecast.storage import files
from gatecast.storage.shared import materialize, workspace

WARC_EXTENSION = ".warc.zst"
MAX_UNSPLIT_BYTES = 64 << 20

_RECORDS_DDL = (
    "archive string, offset long, length long, record_type string, record_id string, date string, "
    "page_id long, url string, refers_to_record string, payload_digest string, "
    "payload_bytes long, payload binary"
)
_BYTES_PER_BATCH = 8 << 20
_BYTES_PER_HEAD = 1 << 10
_BYTES_PER_SCAN = 8 << 20
_BYTES_PER_FETCH = 128 << 10
_LOCATION_COLUMNS = ["archive", "offset"]


@dataclass(frozen=True)
class CompressionConfig:
    """Archive compression settings. None of them affect the data that is read back.

    The dictionary is trained on up to ``sample_records`` records sampled across the table, with
    payloads truncated to ``sample_bytes``. Each task buffers one ``archive_bytes`` file at a time.
    """

    level: int = 3
    dictionary_bytes: int = 110 << 10
    sample_records: int = 1000
    sample_bytes: int = 16 << 10
    archive_bytes: int = 32 << 20


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured: datetime | None = None,
    compression: CompressionConfig = CompressionConfig(),
) -> None:
    """Write one WARC record per row to a new ``folder``, dated ``captured`` (default: now).

    The payload is the full ``html`` in UTF-8, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the first page by ID and URL (nulls first) is written as
    a response and the rest as revisits. Duplicate rows produce duplicate records, and empty input
    produces no archives.

    Output is staged and renamed to ``folder`` last, so a failed run exposes no pages and is safe to
    retry. It leaves only a sibling staging directory, hidden from readers by a leading underscore.
    """
    spark = pages.sparkSession
    fs, output_path = files.resolve(spark, folder)
    if fs.exists(output_path):
        raise FileExistsError(f"{folder} already exists.")
    staging_dir = f"{files.qualify_path(spark, folder).rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    date = (
        (captured or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = null_to_empty("html").cast("binary").alias("payload")
    rows = pages.select(col("page_id").cast("long"), col("url").cast("string"), payload)

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        settings = dictionary, date, compression.level, compression.archive_bytes
        for archive in write_archives(_serialize_records(batches, date), *settings):
            yield pa.record_batch([pa.array([archive], pa.binary())], ["archive"])

    with workspace(spark):
        rows_with_originals = _with_revisit_originals(rows, min_revisit_bytes)
        dictionary = _build_compression_dictionary(rows, date, compression)
        # The text writer copies bytes verbatim and appends its line separator to each file.
        archives = rows_with_originals.mapInArrow(
            build_archives, "archive binary"
        ).selectExpr("string(archive)")
        writer = archives.write.option("maxRecordsPerFile", 1)
        writer.text(staging_dir, compression="none", lineSep=EMPTY_FRAME.decode())
    _rename_archive_files(spark, staging_dir)
    if fs.exists(output_path) or not fs.rename(
        files.resolve(spark, staging_dir)[1], output_path
    ):
        raise OSError(f"{staging_dir} could not be renamed to {folder}.")


def read_warc(
    spark: SparkSession,
    path: str,
    payloads: bool = True,
    whole_bytes: int = MAX_UNSPLIT_BYTES,
) -> DataFrame:
    """Recursively read the ``.warc.zst`` files at ``path``, returning one row per record.

    Rows contain the ``warc_records.WarcRecord`` fields plus the record's ``archive``, ``offset``
    and ``length``. Checksums, lengths and digests are verified, and a corrupt file raises an error
    that names it. With ``payloads=False``, ``payload`` is null and the result serves as an index.

    Spark loads files of up to ``whole_bytes`` into memory in full. Larger files, typical of crawler
    output, are read in blocks through Arrow, which must have access to their file system.
    """

    def scan_archives(rows: Iterator[tuple]) -> Iterator[tuple[str, LocatedRecord]]:
        for name, file_bytes in rows:
            name, file_bytes = name.as_py(), file_bytes.as_buffer()
            content = (
                StoredBytes(name, _BYTES_PER_SCAN)
                if file_bytes is None
                else memoryview(file_bytes)
            )
            with content:
                yield from (
                    (name, located_record)
                    for located_record in read_archive(name, content)
                )

    options = {"pathGlobFilter": f"*{WARC_EXTENSION}", "recursiveFileLookup": True}
    archives = spark.read.load(path, "binaryFile", **options)
    small_files = archives.where(col("length") <= whole_bytes).select("path", "content")
    large_files = archives.where(col("length") > whole_bytes).select("path")
    return _parse_records(
        small_files.unionByName(large_files, allowMissingColumns=True),
        scan_archives,
        payloads,
    )


def fetch_records(locations: DataFrame) -> DataFrame:
    """Fetch the ``read_warc`` row for each distinct, non-null ``archive`` and ``offset`` pair.

    Only the requested frames and their files' dictionaries are read, through Arrow. An offset that
    is not the start of a record raises an error. Large archives are split across tasks.
    """

    def fetch_partition(rows: Iterator[tuple]) -> Iterator[tuple[str, LocatedRecord]]:
        for name, archive_rows in groupby(rows, lambda row: row[0].as_py()):
            offsets = (offset.as_py() for _, offset in archive_rows)
            with StoredBytes(name, _BYTES_PER_FETCH) as content:
                yield from (
                    (name, located_record)
                    for located_record in read_at(name, content, offsets)
                )

    distinct_locations = locations.select(_LOCATION_COLUMNS).dropna().distinct()
    # Locations are far smaller than their records, so Spark must not size partitions from them.
    num_partitions = int(
        locations.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partitioned = distinct_locations.repartition(
        num_partitions, "archive", floor(col("offset") / MAX_UNSPLIT_BYTES)
    )
    return _parse_records(
        partitioned.sortWithinPartitions(_LOCATION_COLUMNS),
        fetch_partition,
        payloads=True,
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the responses and revisits in ``records``, each with its full ``payload``.

    For a revisit, ``refers_to`` is the ``page_id`` of the original response. Both ``refers_to`` and
    ``payload`` are null if that response is missing.
    """
    page_records = materialize(
        records.where(col("record_type").isin(RESPONSE, REVISIT))
    )
    responses, revisits = (
        page_records.where(col("record_type") == t) for t in (RESPONSE, REVISIT)
    )
    referenced_ids = revisits.select(
        col("refers_to_record").alias("record_id")
    ).distinct()
    originals = responses.join(referenced_ids, "record_id", "left_semi").dropDuplicates(
        ["record_id"]
    )
    originals = originals.select("record_id", "page_id", "payload")
    # Materialize so that Spark can split skewed join partitions for heavily revisited pages.
    originals = materialize(originals.toDF("refers_to_record", "refers_to", "payload"))
    resolved = revisits.drop("payload").join(originals, "refers_to_record", "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``page_id``, ``url`` and ``html`` of every page archived at ``path``."""
    return _records_to_pages(resolve_revisits(read_warc(spark, path)))


def fetch_pages(index: DataFrame, wanted: DataFrame) -> DataFrame:
    """Like ``read_pages``, but fetch only the ``wanted`` rows of ``index``, without a full scan."""
    referenced_ids = wanted.select(
        col("refers_to_record").alias("record_id")
    ).distinct()
    originals = index.join(referenced_ids, "record_id", "left_semi")
    records = fetch_records(
        wanted.select(_LOCATION_COLUMNS).union(originals.select(_LOCATION_COLUMNS))
    )
    return _records_to_pages(
        resolve_revisits(records).join(wanted, _LOCATION_COLUMNS, "left_semi")
    )


def _records_to_pages(records: DataFrame) -> DataFrame:
    return records.select("page_id", "url", col("payload").cast("string").alias("html"))


def _parse_records(
    sources: DataFrame, read_records: Callable, payloads: bool
) -> DataFrame:
    """Apply ``read_records`` to each partition and emit the records in size-bounded batches."""
    schema = StructType.fromDDL(_RECORDS_DDL)
    arrow_schema = to_arrow_schema(schema)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (row for batch in batches for row in zip(*batch, strict=True))
        rows = []
        buffered_bytes = 0
        for name, (offset, length, record) in read_records(input_rows):
            payload = record.payload if payloads else None
            rows.append((name, offset, length, *record[:-1], payload))
            buffered_bytes += _BYTES_PER_HEAD + len(payload or b"")
            if buffered_bytes >= _BYTES_PER_BATCH:
                yield pa.record_batch(list(zip(*rows, strict=True)), arrow_schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows, strict=True)), arrow_schema)

    return sources.mapInArrow(parse_partition, schema)


def _with_revisit_originals(rows: DataFrame, min_bytes: int) -> DataFrame:
    """Add the ``original`` page that each duplicate revisits. Groups by digest, not by payload."""
    hashed = rows.withColumn("content", sha2("payload", 256))
    page = struct("page_id", "url")
    grouped_by_digest = hashed.where(F.length("payload") >= min_bytes).groupBy(
        "content"
    )
    originals = grouped_by_digest.agg(
        F.min(page).alias("first"), count("*").alias("n")
    ).where("n > 1")
    originals = originals.select("content", "n", "first.*").toDF(
        "content", "n", "first_id", "first_url"
    )
    first_page = struct(col("first_id").alias("page_id"), col("first_url").alias("url"))
    original = when(isnotnull("n") & (first_page != page), first_page).alias("original")
    return lookup_join(hashed, originals, ["content"], "left").select(
        *rows.columns, original
    )


def _build_compression_dictionary(
    rows: DataFrame, date: str, compression: CompressionConfig
) -> bytes:
    hash_bucket = pmod(xxhash64("page_id", "url"), lit(max(rows.count(), 1)))
    truncated_columns = (
        substring(name, 1, compression.sample_bytes) for name in ("url", "payload")
    )
    sample = rows.where(hash_bucket < compression.sample_records).select(
        "page_id", *truncated_columns
    )
    sample = sample.orderBy("page_id").limit(compression.sample_records)
    records = [
        build_page_record(Page(*row[:2]), bytes(row[2]), date)
        for row in sample.collect()
    ]
    records.append(build_warcinfo_record(date))
    return train_dictionary(records, compression.dictionary_bytes, compression.level)


def _serialize_records(batches: Iterable[pa.RecordBatch], date: str) -> Iterator[bytes]:
    for batch in batches:
        columns = (batch[name].to_pylist() for name in ("page_id", "url", "original"))
        for payload, page_id, url, original in zip(
            batch["payload"], *columns, strict=True
        ):
            original_page = original and Page(**original)
            yield build_page_record(
                Page(page_id, url), payload.as_py(), date, original_page
            )


def _rename_archive_files(spark: SparkSession, folder: str) -> None:
    """Rename Spark's ``.txt`` output to ``.warc.zst``, skipping empty files (not valid archives)."""
    fs, folder_path = files.resolve(spark, folder)

    def rename_file(name: str) -> None:
        source_path = folder_path.suffix(f"/{name}")
        target_path = folder_path.suffix(
            f"/{name.removesuffix('.txt')}{WARC_EXTENSION}"
        )
        if fs.getFileStatus(source_path).getLen() and not fs.rename(
            source_path, target_path
        ):
            raise OSError(f"{folder}/{name} could not be renamed.")

    part_files = [
        name for name in files.list_names(spark, folder) if name.endswith(".txt")
    ]
    concurrently(spark, rename_file, part_files)
