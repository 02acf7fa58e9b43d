"""Ingest raw CSV files, either permissively for reports or with per-line validation."""

from collections.abc import Collection, Sequence
from dataclasses import replace
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from gatecast.dictionary import KEY_COLUMN, LABEL_COLUMN, FIELD_NAMES
from gatecast.jobs.revisions import FlightStore
from gatecast.operators.frames import collect_bounded, create_local_df
from gatecast.operators.joins import lookup_join
from gatecast.sources.csv import DEFAULT_NULL_VALUE, CsvLines
from gatecast.sources.ids import (
    MOVED_FROM,
    PROOF,
    compute_candidate_ids,
    resolve_id_collisions,
    compute_candidate_ids_by_line,
    apply_id_reassignments,
)
from gatecast.sources.tables import FILES_PER_BATCH, table_path
from gatecast.storage.commits import PART, Part
from gatecast.storage.shared import checkpoint, workspace
from gatecast.storage.tables import KeyedTable, Table

INGEST_STATUSES = ("skipped", "bad_shape", "bad_number", "loaded")
_QUARANTINE_STATUSES = ("bad_shape", "bad_number")
_LOAD_KEY_COLUMNS = ["file_name", "load_id"]


def convert_to_flights(csv: CsvLines, data_dir: str) -> None:
    """Write all records, with stable IDs, to the ``flights`` table used by the reports.

    Unparseable fields become null. If the table exists, raise an error and leave it unchanged.
    """
    with workspace(csv.lines.sparkSession):
        # Use a copy so the caller's object never references data that the workspace cleans up.
        csv = replace(csv).require(FIELD_NAMES)
        reassignments = resolve_id_collisions(compute_candidate_ids(csv.records()))
        flights = apply_id_reassignments(csv.typed(ids=True), reassignments).select(
            KEY_COLUMN, *FIELD_NAMES
        )
        flights.write.parquet(table_path(data_dir, "flights"))


class IngestionStore:
    """Store at ``path`` for the flights and quarantined lines of all ingested files.

    A load writes its lines, partitioned by verdict and year, and then records its files in a
    ledger. Only the load recorded for a file is visible to readers. Reloading a file therefore
    replaces its rows, and an interrupted load exposes no partial data and is safe to retry. Fields
    that are empty or match one of the ``missing`` markers are parsed as null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        missing: Sequence[str] = (DEFAULT_NULL_VALUE,),
    ):
        self.spark, self.missing = spark, missing
        self.lines = Table(spark, f"{path}/lines", ["verdict", "flight_year"])
        self.ledger = KeyedTable(spark, f"{path}/ledger", ["file_name"])
        self.delivered = KeyedTable(spark, f"{path}/delivered", ["file_name"])

    def load_new(
        self,
        csv: CsvLines,
        files_per_load: int = FILES_PER_BATCH,
        taken: DataFrame | None = None,
    ) -> None:
        """Load the files that are not yet in the ledger, committing each batch separately."""
        for file_names in batched(self.not_loaded(csv.file_names()), files_per_load):
            self.load(csv.of_files(file_names), taken)

    def not_loaded(self, file_names: Collection[str]) -> list[str]:
        """Return the given file names that are not in the ledger, sorted."""
        if not self.ledger.exists():
            return sorted(file_names)
        requested_df = create_local_df(self.spark, zip(file_names), "file_name string")
        new_files = collect_bounded(
            requested_df.join(self.ledger.scan(), "file_name", "left_anti"),
            len(file_names),
        )
        return sorted(new_files["file_name"].to_pylist())

    def load(self, csv: CsvLines, taken: DataFrame | None = None) -> None:
        """Load files atomically, replacing any previously loaded under the same names.

        Previously loaded lines keep their IDs. A new line never gets an ID that another line has
        used or that is in ``taken``. If a collision forces an ID to be reassigned, the lines are
        written twice.
        """
        verdict = col("verdict")
        is_loaded = verdict == "loaded"
        columns = ["file_name", "verdict", "line", KEY_COLUMN, PROOF, *FIELD_NAMES]
        lines = csv.require(FIELD_NAMES).checked(self.missing).select(columns)
        lines = lines.withColumns(
            {
                "line": when(verdict.isin(*_QUARANTINE_STATUSES), col("line")),
                "flight_year": when(is_loaded, col("flight_year")),
            }
        )
        part = self._append(apply_id_reassignments(lines, None))
        lines = self.lines.scan([part]).select(columns)
        if (
            reassignments := resolve_id_collisions(
                lines.filter(is_loaded), self._held_ids(taken)
            )
        ) is not None:
            part = self._append(apply_id_reassignments(lines, reassignments))
        file_names_df = create_local_df(
            self.spark, zip(csv.listed or ()), "file_name string"
        )
        written_df = self.lines.scan([part]).unionByName(
            file_names_df, allowMissingColumns=True
        )
        counts = written_df.groupBy("file_name").agg(
            count(verdict).alias("n_lines"),
            *(count_if(verdict == status).alias(status) for status in INGEST_STATUSES),
            count_if(is_loaded & col(LABEL_COLUMN).isNotNull()).alias("labelled"),
        )
        self.ledger.upsert(
            self._with_history(counts.withColumn("load_id", lit(part.id)))
        )

    def deliver(self, flight_store: FlightStore) -> None:
        """Atomically sync pending loads to ``flight_store``, which must be the only sync target.

        Flights from a reloaded file replace those from its earlier loads. Only the affected loads
        are read, and an interrupted sync is safe to retry.
        """
        pending = self.ledger.read().select(*_LOAD_KEY_COLUMNS, "earlier_loads")
        if self.delivered.exists():
            pending = pending.join(
                self.delivered.read(), _LOAD_KEY_COLUMNS, "left_anti"
            )
        pending = checkpoint(pending)
        if flight_store.table.exists() and pending.isEmpty():
            return
        earlier_loads = pending.select("file_name", explode("earlier_loads"))
        flights = self._flights_of(pending.select(_LOAD_KEY_COLUMNS))
        deleted_ids = (
            self._flights_of(earlier_loads)
            .select(KEY_COLUMN)
            .distinct()
            .join(flights, KEY_COLUMN, "left_anti")
        )
        flight_store.load(flights, deleted_ids)
        self.delivered.upsert(pending.select(_LOAD_KEY_COLUMNS))

    def report(self) -> DataFrame:
        """Return per-file counts of total lines, lines by verdict and ``labelled`` flights."""
        return self.ledger.read().drop("load_id", "earlier_loads")

    def flights(self) -> DataFrame:
        """Return the loaded rows. Filtering on ``flight_year`` enables partition pruning."""
        return self._current("loaded").select("file_name", KEY_COLUMN, *FIELD_NAMES)

    def ids_of(self, lines: DataFrame) -> DataFrame:
        """Map each ``line_id`` of an archive to its ``flight_id`` here, assuming it was loaded."""
        reassigned_df = (
            self._current("loaded")
            .dropna(subset=MOVED_FROM)
            .select(MOVED_FROM, PROOF, KEY_COLUMN)
        )
        joined_df = lookup_join(
            compute_candidate_ids_by_line(lines),
            reassigned_df.toDF(KEY_COLUMN, PROOF, "moved"),
            [KEY_COLUMN, PROOF],
            "left",
        )
        return joined_df.select(
            "line_id", coalesce("moved", KEY_COLUMN).alias(KEY_COLUMN)
        )

    def quarantine(self) -> DataFrame:
        """Return the malformed lines with their file name, raw text and rejection ``reason``."""
        reason = col("verdict").alias("reason")
        return self._current(*_QUARANTINE_STATUSES).select("file_name", "line", reason)

    def _append(self, lines: DataFrame) -> Part:
        # Late-arriving records would make every task write a small file per year. Rebalancing
        # groups rows by partition, and adaptive query execution splits large years across tasks.
        return self.lines.append(lines.hint("rebalance", *self.lines.partition_by))

    def _held_ids(self, taken: DataFrame | None) -> DataFrame | None:
        reserved_id_dfs = (
            []
            if taken is None
            else [taken.select(KEY_COLUMN, lit(None).cast("long").alias(PROOF))]
        )
        if self.ledger.exists():
            load_ids = explode(array_append("earlier_loads", col("load_id"))).alias(
                PART
            )
            reserved_id_dfs.append(
                self._loaded_in(self.ledger.read().select(load_ids)).select(
                    KEY_COLUMN, PROOF
                )
            )
        return reduce(DataFrame.union, reserved_id_dfs) if reserved_id_dfs else None

    def _with_history(self, entries: DataFrame) -> DataFrame:
        empty_array = array().cast("array<string>")
        if not self.ledger.exists():
            return entries.withColumn("earlier_loads", empty_array)
        load_history = array_append("earlier_loads", col("load_id")).alias(
            "earlier_loads"
        )
        joined_df = entries.join(
            self.ledger.read().select("file_name", load_history), "file_name", "left"
        )
        return joined_df.withColumn(
            "earlier_loads", coalesce("earlier_loads", empty_array)
        )

    def _current(self, *statuses: str) -> DataFrame:
        loads = self.ledger.read().select(_LOAD_KEY_COLUMNS).toDF("file_name", PART)
        lines = self.lines.scan().filter(col("verdict").isin(*statuses))
        return lookup_join(lines, loads, ["file_name", PART], "left_semi")

    def _flights_of(self, loads: DataFrame) -> DataFrame:
        """Return the flights for the given (file name, load ID) pairs."""
        loads = loads.toDF("file_name", PART)
        lines = lookup_join(
            self._loaded_in(loads), loads, ["file_name", PART], "left_semi"
        )
        return lines.select(KEY_COLUMN, *FIELD_NAMES)

    def _loaded_in(self, loads: DataFrame) -> DataFrame:
        """Return the loaded lines of the parts listed in ``loads``. Other parts are pruned."""
        parts = collect_bounded(
            loads.select(PART).distinct(), len(self.lines.log.history())
        )
        predicate = col(PART).isin(parts[PART].to_pylist()) & (
            col("verdict") == "loaded"
        )
        return self.lines.scan().filter(predicate)
