"""Incremental correlation matrix and feature screening over streaming flight records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gatecast.operators.comoments import SUMMARY_DDL, Summary, summarise_pairs
from gatecast.operators.correlation import (
    REDUNDANCY_THRESHOLD,
    WEAK_THRESHOLD,
    correlation_matrix_from_summary,
    screen_features_from_summary,
)
from gatecast.operators.frames import create_local_df
from gatecast.storage.tables import Table
from gatecast.streaming.base import StreamJob

_STATE_SCHEMA = f"batch long, numeric array<string>, text array<string>, {SUMMARY_DDL}"


class RunningCorrelations(StreamJob):
    """Maintains the centred co-moments of all records so far, equivalent to a single full scan.

    Each batch merges its summary into a single-row state table, so records are never reread or
    shuffled. The row stores the last batch ID, so a replayed batch is not counted twice.
    """

    def __init__(self, spark: SparkSession, path: str, every: str | None = None):
        super().__init__(spark, path, every)
        self.table = Table(spark, self.table_path)

    def start(
        self,
        df: DataFrame,
        label: str,
        numeric: Sequence[str],
        text: Sequence[str] = (),
    ) -> StreamingQuery:
        """Start tracking the label and candidate features. Resuming requires the same columns."""
        columns = {"numeric": [*numeric, label], "text": list(text)}
        if self.table.exists() and (state := self._stored()) | columns != state:
            raise ValueError(f"{self.path} follows {state['numeric'] + state['text']}.")

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            state = self._stored() if self.table.exists() else None
            if state is None or state["batch"] < batch_id:
                summary = summarise_pairs(batch_df, **columns)
                summary = Summary.of_row(state).merge(summary) if state else summary
                row = batch_id, *columns.values(), *summary.as_row().values()
                self.table.replace(create_local_df(self.spark, [row], _STATE_SCHEMA))

        projected_df = df.select(*dict.fromkeys([*numeric, label, *text]))
        return self._launch(projected_df.writeStream.foreachBatch(merge_batch))

    def matrix(self) -> DataFrame:
        """Return the current ``correlation.correlation_matrix`` of the numeric features and label."""
        state = self._stored()
        return correlation_matrix_from_summary(
            self.spark, Summary.of_row(state), state["numeric"]
        )

    def verdicts(
        self, redundant: float = REDUNDANCY_THRESHOLD, weak: float = WEAK_THRESHOLD
    ) -> DataFrame:
        """Return the current ``correlation.screen_features`` result for the given thresholds."""
        state = self._stored()
        candidates = state["numeric"][:-1], state["text"]
        return screen_features_from_summary(
            self.spark, Summary.of_row(state), *candidates, redundant, weak
        )

    def _stored(self) -> dict:
        (row,) = self.table.read().toArrow().to_pylist()
        return row
