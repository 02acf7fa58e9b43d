"""Late-arriving updates, inserts and deletes that carriers send for flight records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from gatecast.dictionary import KEY_COLUMN
from gatecast.operators.joins import get_latest_per_key

# Revisions are ordered by timestamp; the highest revision id breaks ties.
VERSION_COLUMNS = ("revised_ts", "revision_id")

# The `fate` values from `build_revision_diff` that make up the table at each stage.
STATUSES_BY_STAGE = {
    "before": ("unchanged", "superseded"),
    "after": ("unchanged", "revised"),
}


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision per flight, regardless of delivery order or duplicates."""
    return get_latest_per_key(revisions, [KEY_COLUMN], VERSION_COLUMNS)


def build_revision_diff(flights: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return each original and revised record once, with its change status in ``fate``."""
    revised_ids_df = revisions.select(
        KEY_COLUMN, lit("superseded").alias("fate")
    ).distinct()
    original_df = flights.join(revised_ids_df, KEY_COLUMN, "left").fillna(
        {"fate": "unchanged"}
    )
    latest_df = get_latest_revisions(
        revisions.select(*flights.columns, *VERSION_COLUMNS, "withdrawn")
    )
    revised_df = latest_df.filter(~col("withdrawn")).select(flights.columns)
    return original_df.unionByName(revised_df.withColumn("fate", lit("revised")))
