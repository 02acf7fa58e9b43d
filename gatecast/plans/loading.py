"""Ingestion plans: parse raw CSV lines, merge revisions and validate the result."""

from pyspark.sql import DataFrame, SparkSession

from gatecast.dictionary import FIELD_NAMES
from gatecast.jobs.ingest import IngestionStore
from gatecast.jobs.revisions import FlightStore
from gatecast.operators import audit, prepare
from gatecast.plans import inputs
from gatecast.sources.tables import read_table
from gatecast.storage.shared import resolve_output_dir
from gatecast.storage.tables import overwrite_table


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type from all records, treating ``NA`` as text and then as null."""
    return inputs.load_csv_lines(spark, data_dir).infer_types()


def csv_missing_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing (empty or a common null marker), numeric and text values per CSV column."""
    return inputs.load_csv_lines(spark, data_dir).count_values()


def csv_read_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each CSV record into 29 typed fields, setting only the malformed fields to null."""
    return (
        inputs.load_csv_lines(spark, data_dir).typed().select("line_id", *FIELD_NAMES)
    )


def cast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each CSV record's label and two features to double, or null if not numeric."""
    raw_df = inputs.load_csv_lines(spark, data_dir).text()
    return prepare.cast_numeric(raw_df).select("line_id", *prepare.CASTS)


def csv_ingest_validated(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the CSV files by year, quarantine bad lines, and count each file's lines by status."""
    store = IngestionStore(spark, resolve_output_dir(spark, out_dir, "loaded-files"))
    store.load(inputs.load_csv_lines(spark, data_dir))
    return store.report()


def merge_revisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create the flight table if it does not exist, merge the revisions, and return the table."""
    store = FlightStore(spark, resolve_output_dir(spark, out_dir, "flight-store"))
    if not store.table.exists():
        store.load(inputs.flights(spark, data_dir))
    store.apply(read_table(spark, data_dir, "flight_revisions"))
    return store.read()


def dictionary_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the records that violate each data dictionary rule, and write out their IDs."""
    airports_df = read_table(spark, data_dir, "airports")
    counts_df, violations_df = audit.audit(inputs.flights(spark, data_dir), airports_df)
    overwrite_table(violations_df, resolve_output_dir(spark, out_dir, "offenders"))
    return counts_df
