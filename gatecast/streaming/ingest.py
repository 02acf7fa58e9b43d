"""Streaming ingestion of CSV files into model-table rows or validated flights."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gatecast.dictionary import FIELD_NAMES
from gatecast.jobs.ingest import IngestionStore
from gatecast.jobs.revisions import FlightStore
from gatecast.operators.frames import collect_bounded, create_local_df
from gatecast.operators.prepare import CASTS, build_finite_model_table
from gatecast.sources.csv import (
    MAX_FILES,
    DEFAULT_NULL_VALUE,
    CsvLines,
    stream_file_names,
)
from gatecast.sources.tables import FILES_PER_BATCH
from gatecast.storage.shared import workspace
from gatecast.storage.tables import KeyedTable
from gatecast.streaming.base import AppendJob, StreamJob

_REJECTED_FILES_SCHEMA = "file_name string, reason string"


class CsvToModelTable(AppendJob):
    """Appends a row for each line with a parseable label. The checkpoint tracks processed files."""

    def start(self, csv: CsvLines) -> StreamingQuery:
        model_df = build_finite_model_table(
            csv.require(["origin", "dest", *CASTS.values()]).text()
        )
        provenance_columns = [
            column for column in csv.lines.columns if column != "line"
        ]
        return self._start(
            model_df.select(*provenance_columns, "origin", "dest", *CASTS)
        )


class IngestFiles(StreamJob):
    """Validates exports as they arrive and loads them into the ``IngestionStore`` at ``path``.

    The stream contains only file names, and each micro-batch reads its files as a batch job would.
    Files can therefore have arbitrary headers and multiline records and still be split across
    tasks. An unreadable file is recorded as rejected, with a reason, and does not block the others.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        every: str | None = None,
        missing: Sequence[str] = (DEFAULT_NULL_VALUE,),
    ):
        super().__init__(spark, path, every)
        self.loaded = IngestionStore(spark, path, missing)
        self.refusals = KeyedTable(spark, f"{path}/refusals", ["file_name"])

    def start(
        self,
        input_path: str,
        root: str | None = None,
        store: FlightStore | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> StreamingQuery:
        """Watch ``input_path`` and keep ``store`` in sync with it. Files must appear atomically."""

        def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
            file_names = collect_bounded(batch_df, MAX_FILES)["file_name"].to_pylist()
            with workspace(self.spark):
                csv = CsvLines.open(self.spark, input_path, root).of_files(
                    self.loaded.not_loaded(file_names)
                )
                csv, rejections = csv.without_refused(FIELD_NAMES)
                if rejections:
                    self.refusals.upsert(
                        create_local_df(
                            self.spark, rejections.items(), _REJECTED_FILES_SCHEMA
                        )
                    )
                if csv.listed or not self.loaded.ledger.exists():
                    self.loaded.load(csv, store and store.revised_ids())
                if store:
                    self.loaded.deliver(store)

        new_files_df = stream_file_names(self.spark, input_path, root, files_per_batch)
        return self._launch(new_files_df.writeStream.foreachBatch(ingest_batch))

    def refused(self) -> DataFrame:
        """Return the rejected files, each with its ``reason``.

        The stream processes each file name only once. A corrected file drops off this list once
        ``IngestionStore`` loads it.
        """
        if not self.refusals.exists():
            return create_local_df(self.spark, [], _REJECTED_FILES_SCHEMA)
        if not self.loaded.ledger.exists():
            return self.refusals.read()
        return self.refusals.read().join(
            self.loaded.ledger.scan(), "file_name", "left_anti"
        )
