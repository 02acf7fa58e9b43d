"""Schemas and readers for the Parquet tables and streaming feeds."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from gatecast.dictionary import FIELDS_DDL
from gatecast.storage import files

SCHEMAS = {
    "flights": f"flight_id bigint, {FIELDS_DDL}",
    "flight_lines": "line_id bigint, file_name string, line_no bigint, line string",
    "flight_revisions": (
        "revision_id bigint, flight_id bigint, revised_ts timestamp, withdrawn boolean, "
        + FIELDS_DDL
    ),
    "departures": (
        "flight_id bigint, takeoff_ts timestamp, sent_ts timestamp, unique_carrier string, "
        "flight_num int, tail_num string, origin string, dest string, distance int, "
        "crs_dep_time int, crs_elapsed_time int, dep_delay int, taxi_out int"
    ),
    "arrivals": (
        "message_id bigint, flight_id bigint, arrived_ts timestamp, sent_ts timestamp, "
        "arr_delay int, air_time int, taxi_in int, diverted int"
    ),
    "airports": "airport_code string, airport_name string, area string, utc_offset_min int",
}

# Cap the files per micro-batch so that stopping during a backlog loses only one batch of work.
FILES_PER_BATCH = 1000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS`` from its file or directory in ``data_dir``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_feed(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read one of the tables as a stream that picks up new files as they are added."""
    reader = create_file_stream_reader(spark, files_per_batch).schema(SCHEMAS[name])
    return reader.parquet(to_stream_path(spark, table_path(data_dir, name)))


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a rate-limited file stream reader that accepts late-arriving files.

    With the default ``maxFileAge``, Spark ignores files dated over a week before the newest one.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a file path to a glob matching only that file, as a stream cannot watch a file."""
    return re.sub(r"([^/]+)$", r"{\1}", path) if files.is_file(spark, path) else path
