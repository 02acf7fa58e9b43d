"""Matrix-vector products for a sparse matrix with one row per category, at any cardinality."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, size

from gatecast.operators.frames import collect_bounded
from gatecast.session import register_pickle_by_value
from gatecast.storage.shared import checkpoint

register_pickle_by_value(__name__)

# Default limit on entries (12 bytes each) collected to the driver for local multiplication.
MAX_LOCAL_ENTRIES = 4_000_000


class SparseRowMatrix:
    """Sparse matrix ``S`` stored as ``(code, weight, slots, values)`` rows, with weights ``W``.

    Entries are counted up front. A small matrix is collected to the driver, avoiding a Spark job
    per product. A large one stays in shared storage, and each task holds only one batch of rows
    and two vectors in memory.
    """

    def __init__(self, rows: DataFrame, local_entries: int = MAX_LOCAL_ENTRIES):
        self.rows = checkpoint(rows)
        self.count, num_entries = self.rows.agg(
            count("*"), F.sum(size("slots"))
        ).first()
        self._fetched = (
            self.rows.toArrow() if (num_entries or 0) <= local_entries else None
        )

    def gram(self, vector: np.ndarray) -> np.ndarray:
        """Compute ``S' W S vector`` without materialising the Gram matrix."""
        if self._fetched is not None:
            return _gram_vector_product(self._fetched.to_batches(), vector)

        def multiply_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            product = _gram_vector_product(batches, vector)
            yield pa.record_batch(
                {"slot": np.flatnonzero(product), "part": product[product != 0]}
            )

        product_df = (
            self.rows.mapInArrow(multiply_partition, "slot long, part double")
            .groupBy("slot")
            .sum("part")
        )
        indices, values = collect_bounded(product_df, len(vector)).columns
        return np.bincount(indices.to_numpy(), values.to_numpy(), len(vector))

    def dots(self, vector: np.ndarray, code_col: str, output_col: str) -> DataFrame:
        """Compute ``W S vector`` as a DataFrame with columns ``code_col`` and ``output_col``."""
        schema = f"`{code_col}` string, `{output_col}` double"

        def compute_dot_products(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    {
                        code_col: batch["code"],
                        output_col: _weighted_dot_products(batch, vector),
                    }
                )

        if self._fetched is None or not self.count:
            return self.rows.mapInArrow(compute_dot_products, schema)
        table = pa.Table.from_batches(compute_dot_products(self._fetched.to_batches()))
        return self.rows.sparkSession.createDataFrame(table, schema)


def _extract_sparse_entries(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    indices, values = batch["slots"], batch["values"]
    return (
        indices.value_lengths().to_numpy(),
        indices.flatten().to_numpy(),
        values.flatten().to_numpy(),
    )


def _weighted_dot_products(batch: pa.RecordBatch, vector: np.ndarray) -> np.ndarray:
    lengths, indices, values = _extract_sparse_entries(batch)
    dot_products = np.add.reduceat(
        values * vector[indices], np.cumsum(lengths) - lengths
    )
    return dot_products * batch["weight"].to_numpy()


def _gram_vector_product(
    batches: Iterable[pa.RecordBatch], vector: np.ndarray
) -> np.ndarray:
    product = np.zeros(len(vector))
    for batch in batches:
        lengths, indices, values = _extract_sparse_entries(batch)
        product += np.bincount(
            indices,
            values * _weighted_dot_products(batch, vector).repeat(lengths),
            len(vector),
        )
    return product
