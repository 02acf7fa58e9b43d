"""Maintain a flight table by upserting batches of revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from gatecast.dictionary import KEY_COLUMN, FIELD_NAMES
from gatecast.operators.revisions import VERSION_COLUMNS, get_latest_revisions
from gatecast.storage.shared import checkpoint
from gatecast.storage.tables import BucketedTable

_STORE_COLUMNS = (KEY_COLUMN, *VERSION_COLUMNS, "withdrawn", *FIELD_NAMES)


class FlightStore:
    """Table of the latest revision of each flight, keyed by ``flight_id``.

    Each batch is committed atomically and writes only the changed records. A withdrawn flight is
    kept as a tombstone so that a late-arriving older revision cannot restore it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = BucketedTable(spark, path, [KEY_COLUMN])

    def load(self, flights: DataFrame, deleted_ids: DataFrame | None = None) -> None:
        """Upsert flights as originally reported, and soft-delete those in ``deleted_ids``.

        Flights that have been revised are left unchanged in both cases.
        """
        records = flights.select(
            KEY_COLUMN, *FIELD_NAMES, lit(False).alias("withdrawn")
        )
        if deleted_ids is not None:
            tombstones = deleted_ids.select(KEY_COLUMN, lit(True).alias("withdrawn"))
            records = records.unionByName(tombstones, allowMissingColumns=True)
        null_version_columns = {
            "revised_ts": lit(None).cast("timestamp"),
            "revision_id": lit(None).cast("bigint"),
        }
        self.table.upsert(
            self._not_outdated(
                records.withColumns(null_version_columns).select(*_STORE_COLUMNS)
            )
        )

    def apply(self, revisions: DataFrame) -> None:
        """Apply a batch of revisions idempotently. Batches may arrive in any order."""
        changes = checkpoint(
            self._not_outdated(get_latest_revisions(revisions.select(*_STORE_COLUMNS)))
        )
        if not (self.table.exists() and changes.isEmpty()):
            self.table.upsert(changes)

    def read(self) -> DataFrame:
        """Return the current flights with their ``revision_id``, which is null if unrevised."""
        return (
            self.table.read()
            .filter(~col("withdrawn"))
            .select(KEY_COLUMN, "revision_id", *FIELD_NAMES)
        )

    def revised_ids(self) -> DataFrame | None:
        """Return the IDs of revised flights, possibly with duplicates, or None for a new store."""
        if not self.table.exists():
            return None
        return (
            self.table.scan().filter(col("revision_id").isNotNull()).select(KEY_COLUMN)
        )

    def version(self) -> str:
        """Return the content version, which is stable across compaction and no-op revisions."""
        parts = self.table.log.current()
        if not parts:
            raise FileNotFoundError(
                f"No flights have been loaded at {self.table.log.path}"
            )
        return parts[-1].content

    def _not_outdated(self, records: DataFrame) -> DataFrame:
        if not self.table.exists():
            return records
        # Parquet statistics let this filter skip files that contain no revised flights.
        revised_df = self.table.read().filter(col("revision_id").isNotNull())
        stored_versions = revised_df.select(
            KEY_COLUMN, struct(*VERSION_COLUMNS).alias("_stored")
        )
        is_newer = col("_stored").isNull() | (struct(*VERSION_COLUMNS) > col("_stored"))
        return (
            records.join(stored_versions, KEY_COLUMN, "left")
            .filter(is_newer)
            .drop("_stored")
        )
