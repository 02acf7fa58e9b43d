"""Parquet tables with atomic writes."""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gatecast.operators.joins import join_null_safe, get_latest_per_key, lookup_join
from gatecast.storage import files
from gatecast.storage.commits import PART, CommitLog, Part

_SCHEMA_FILE = "_schema.json"
_BUCKETS_FILE = "_buckets"


class Table:
    """A table that supports appends and full overwrites, partitioned by ``partition_by``."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.log = CommitLog(spark, path)
        self.partition_by = list(partition_by)

    def exists(self) -> bool:
        return bool(self.log.history())

    def append(self, df: DataFrame) -> Part:
        return self._write(df)

    def replace(self, df: DataFrame) -> Part:
        return self._write(df, supersede_from=0)

    def read(self) -> DataFrame:
        return self.scan().drop(PART)

    def scan(self, parts: Sequence[Part] | None = None) -> DataFrame:
        """Read all rows in ``parts`` (the current parts by default), with a part ID column."""
        parts = self.log.current() if parts is None else parts
        if not parts:
            raise FileNotFoundError(f"No table has been written at {self.log.path}")
        part_dirs = [self.log.folder(part) for part in parts]
        schema = self._schema(parts[-1]).add(PART, "string")
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.log.path)
            .parquet(*part_dirs)
        )
        return df.select(schema.names)

    def _schema(self, part: Part) -> StructType:
        schema_json = files.read_text(
            self.spark, f"{self.log.folder(part)}/{_SCHEMA_FILE}"
        )
        return StructType.fromJson(json.loads(schema_json))

    def _write(
        self, df: DataFrame, supersede_from: int | None = None, content_id: str = ""
    ) -> Part:
        with self.log.commit(supersede_from, content_id) as part:
            part_dir = self.log.folder(part)
            self._save(df, part_dir)
            files.create(self.spark, f"{part_dir}/{_SCHEMA_FILE}", df.schema.json())
        return part

    def _save(self, df: DataFrame, part_dir: str) -> None:
        df.write.partitionBy(*self.partition_by).parquet(part_dir)


class KeyedTable(Table):
    """A merge-on-read table with one row per key, upserted by a single writer.

    An upsert is idempotent and writes only the incoming rows, so its cost is independent of the
    table size. Reads take each key from the latest part that contains it.
    """

    MAX_PARTS = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, partition_by)
        self.key = list(key)

    def upsert(self, df: DataFrame) -> Part:
        """Insert rows, replacing existing rows with the same keys. Keys in ``df`` must be unique."""
        part = self.append(df)
        parts = self.log.current()
        if len(parts) > self.MAX_PARTS:
            self._fold(self._small_tail(parts))
        return part

    def read(self) -> DataFrame:
        return self._merged(self.log.current())

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Look up rows by the distinct keys in ``keys_df``. Only matching rows are shuffled."""
        versions_df = lookup_join(
            self.scan(), keys_df.select(self.key), self.key, "left_semi"
        )
        return get_latest_per_key(versions_df, self.key, [PART]).drop(PART)

    def compact(self) -> None:
        """Rewrite the table as a single part so that reads need no join."""
        parts = self.log.current()
        if len(parts) > 1:
            self._fold(parts)

    def _merged(self, parts: Sequence[Part]) -> DataFrame:
        base_df = self.scan(parts[:1]).drop(PART)
        if len(parts) == 1:
            return base_df
        changes_df = self.scan(parts[1:])
        unchanged_df = join_null_safe(
            base_df, changes_df.select(self.key), self.key, "left_anti"
        )
        if len(parts) > 2:
            changes_df = get_latest_per_key(changes_df, self.key, [PART])
        return unchanged_df.unionByName(changes_df.drop(PART))

    def _fold(self, parts: Sequence[Part]) -> None:
        self._write(self._merged(parts), parts[0].number, parts[-1].content)

    def _small_tail(self, parts: Sequence[Part]) -> Sequence[Part]:
        """Select the latest parts for compaction, stopping before one much larger than their total.

        This limits write amplification, since large parts are rarely rewritten.
        """
        sizes = [
            files.get_total_bytes(self.spark, self.log.folder(part)) for part in parts
        ]
        start = len(parts) - 2
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        return parts[start:]


class BucketedTable(KeyedTable):
    """A ``KeyedTable`` for non-null keys that avoids shuffling its rows on read.

    Each part is bucketed by key, with one bucket per shuffle partition in the session. A read
    shuffles only the keys of later parts, to anti-join the replaced rows out of each bucket.
    """

    def _save(self, df: DataFrame, part_dir: str) -> None:
        conf_keys = (
            "spark.sql.shuffle.partitions",
            "spark.sql.sources.bucketing.maxBuckets",
        )
        num_buckets = min(int(self.spark.conf.get(name)) for name in conf_keys)
        writer = df.repartition(num_buckets, *self.key).write.bucketBy(
            num_buckets, *self.key
        )
        with self._catalog_entry() as name:
            writer.saveAsTable(
                name, "parquet", path=files.qualify_path(self.spark, part_dir)
            )
        files.create(self.spark, f"{part_dir}/{_BUCKETS_FILE}", str(num_buckets))

    def _merged(self, parts: Sequence[Part]) -> DataFrame:
        def read_current_rows(part_index: int) -> DataFrame:
            later_keys_df = self.scan(parts[part_index + 1 :]).select(self.key)
            return self._in_buckets(parts[part_index]).join(
                later_keys_df, self.key, "left_anti"
            )

        latest_df = self.scan(parts[-1:]).drop(PART)
        return reduce(
            DataFrame.unionByName,
            map(read_current_rows, range(len(parts) - 1)),
            latest_df,
        )

    def _in_buckets(self, part: Part) -> DataFrame:
        part_dir = self.log.folder(part)
        num_buckets = int(files.read_text(self.spark, f"{part_dir}/{_BUCKETS_FILE}"))
        location = files.qualify_path(self.spark, part_dir).replace("'", "\\'")
        with self._catalog_entry() as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({self._schema(part).toDDL()}) USING parquet CLUSTERED BY "
                f"({', '.join(self.key)}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(name)

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary table name, and drop the table on exit.

        Spark reads bucketing metadata only from its catalog. Dropping an external table keeps its
        files.
        """
        name = f"gatecast_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def overwrite_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df``, and return the rows read back from storage."""
    table = Table(df.sparkSession, path, partition_by)
    return table.scan([table.replace(df)]).drop(PART)
