"""Base classes for streaming jobs: checkpoint and table locations, and append and upsert sinks.

Messages are processed however late they arrive, so no job has a watermark and state is never
evicted. State is kept on disk in RocksDB, unless the session configures another state store.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gatecast.dictionary import KEY_COLUMN
from gatecast.session import default_settings, is_local
from gatecast.storage.tables import KeyedTable

_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_MIN_CLUSTER_PARTITIONS = 200


class StreamJob:
    """A streaming job stored under ``path``. Restarting with the same path resumes it.

    If ``every`` is a trigger interval such as ``"1 minute"``, the job runs until stopped.
    Otherwise it processes all available data and terminates.
    """

    def __init__(self, spark: SparkSession, path: str, every: str | None = None):
        self.spark = spark
        self.path = path
        self.every = every
        self.table_path = f"{path}/table"

    def _launch(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", f"{self.path}/checkpoint").trigger(
            **trigger
        )
        with default_settings(
            self.spark, _STATE_STORE_CONF | _get_state_partition_conf(self.spark)
        ):
            return writer.start()


class AppendJob(StreamJob):
    """Appends rows to a Parquet table. The file sink's metadata log gives exactly-once output."""

    def _start(self, df: DataFrame) -> StreamingQuery:
        return self._launch(
            df.writeStream.format("parquet").option("path", self.table_path)
        )

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.table_path)


class UpsertJob(StreamJob):
    """Maintains a table with one row per ``key`` from a streaming aggregation.

    Each micro-batch upserts the rows it changed, so replaying a batch is idempotent.
    """

    key: tuple[str, ...] = (KEY_COLUMN,)

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(self.spark, self.table_path, self.key)

    def _start(self, changes_df: DataFrame) -> StreamingQuery:
        writer = changes_df.writeStream.outputMode("update")
        return self._launch(
            writer.foreachBatch(lambda batch_df, number: self._store(batch_df, number))
        )

    def _store(self, batch_df: DataFrame, number: int) -> None:
        self.table.upsert(batch_df)

    def read(self) -> DataFrame:
        return self.table.read()


def deduplicate_messages(messages_df: DataFrame) -> DataFrame:
    """Keep one message per flight, regardless of how often or how late it is redelivered.

    Streaming deduplication shuffles all duplicates of a key to one task, so each Arrow batch is
    deduplicated locally first. This prevents skew from a message stuck in a redelivery loop.
    """

    def deduplicate_within_batches(batches):
        for batch in batches:
            yield batch.take(
                np.unique(batch.column(KEY_COLUMN).to_numpy(), return_index=True)[1]
            )

    return messages_df.mapInArrow(
        deduplicate_within_batches, messages_df.schema
    ).dropDuplicates([KEY_COLUMN])


def _get_state_partition_conf(spark: SparkSession) -> dict[str, str]:
    """Use one state partition per core, with a minimum on clusters as they may still scale up."""
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = (
        num_cores if is_local(spark) else max(num_cores, _MIN_CLUSTER_PARTITIONS)
    )
    return {"spark.sql.shuffle.partitions": str(num_partitions)}
