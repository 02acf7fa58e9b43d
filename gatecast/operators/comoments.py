"""Single-pass centred co-moments for every column pair, using pairwise-complete rows.

Raw sums of squares suffer catastrophic cancellation when values are far from 0, and a global shift
does not help because each pair uses different rows. Instead, each task groups rows by missing-value
pattern, centres each group on its own mean, and for each pair merges the groups that have both
columns (Chan, Golub and LeVeque, "Updating Formulae and a Pairwise Algorithm for Computing Sample
Variances", 1979). The same merge combines batches, tasks and tables. Only summaries are shuffled.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import groupby, pairwise
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, lit, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, FloatType, StructField, StructType

from gatecast.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Schema of a summary serialised as a single row, with its matrices flattened.
SUMMARY_DDL = (
    "n array<long>, low array<double>, high array<double>, rise array<double>, "
    "squares array<double>, products array<double>, examples array<array<binary>>"
)

# Missing-value groups are merged in chunks whose arrays hold roughly this many elements.
_CELLS_PER_MERGE = 1 << 20
# Tree aggregation fan-in: a group's summaries are merged in blocks of this many tasks first.
_TASKS_PER_MERGE = 1024


class PairMoments(NamedTuple):
    """Square matrices where ``[a, b]`` describes column ``a`` over rows in which ``b`` is present.

    The mean is stored as ``rise``, its offset from the minimum, to preserve precision for values
    far from 0. ``squares`` and ``products`` are sums centred on each pair's own means.
    """

    n: np.ndarray
    low: np.ndarray
    high: np.ndarray
    rise: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "PairMoments":
        """Compute the moments of ``values[column, row]``, treating non-finite values as missing."""
        size, present = len(values), np.isfinite(values)
        zeros = np.zeros((size, size))
        total = cls(
            zeros.astype(np.int64), zeros + np.inf, zeros - np.inf, zeros, zeros, zeros
        )
        if not values.size:
            return total
        patterns = np.packbits(present, axis=0)
        order = np.lexsort(patterns)
        changes = np.flatnonzero(np.diff(patterns[:, order]).any(axis=0)) + 1
        bounds = np.r_[0, changes, len(order)]
        step = max(_CELLS_PER_MERGE // size**2, 1)
        for start in range(0, len(bounds) - 1, step):
            chunk_bounds = bounds[start : start + step + 1]
            grouped = values.take(order[chunk_bounds[0] : chunk_bounds[-1]], axis=1)
            total = total.merge(_compute_group_moments(grouped, np.diff(chunk_bounds)))
        return total

    def merge(self, other: "PairMoments") -> "PairMoments":
        """Return the combined moments of both sets of rows."""
        n, low, high, rise, squares, products = map(
            np.stack, zip(self, other, strict=True)
        )
        return _merge_moments(
            n, low, high, rise, squares.sum(axis=0), products.sum(axis=0)
        )

    def correlations(self) -> np.ndarray:
        """Return Pearson's r for each pair, or NaN if either column is constant on its rows."""
        has_variance = (self.low < self.high) & (self.squares > 0)
        norms = np.where(has_variance, np.sqrt(self.squares), np.nan)
        r = np.clip((self.products + self.products.T) / 2 / (norms * norms.T), -1, 1)
        np.fill_diagonal(r, np.sign(r.diagonal()))
        return r


class Summary(NamedTuple):
    """Pairwise moments of numeric columns, plus up to two distinct values per text column."""

    numbers: PairMoments
    examples: list[list]

    @classmethod
    def of_row(cls, row: Mapping) -> "Summary":
        """Deserialise a summary from the output of ``as_row``."""
        size = isqrt(len(row["n"]))
        arrays = (np.reshape(row[name], (size, size)) for name in PairMoments._fields)
        return cls(PairMoments(*arrays), row["examples"])

    def as_row(self) -> dict[str, list]:
        """Serialise losslessly to a ``SUMMARY_DDL`` row for shuffling or storage."""
        arrays = {
            name: array.ravel().tolist()
            for name, array in self.numbers._asdict().items()
        }
        return arrays | {"examples": self.examples}

    def merge(self, other: "Summary") -> "Summary":
        """Return the combined summary of both sets of rows, e.g. last year's and this year's."""
        pairs = zip(self.examples, other.examples, strict=True)
        return Summary(
            self.numbers.merge(other.numbers), [sorted({*a, *b})[:2] for a, b in pairs]
        )


def summarise_pairs(
    rows: DataFrame, numeric: Sequence[str], text: Sequence[str] = ()
) -> Summary:
    """Compute a ``Summary`` in one scan, treating null, NaN and infinite values as missing."""
    size = len(numeric)
    arrow_schema = to_arrow_schema(StructType.fromDDL(SUMMARY_DDL))
    empty_summary = Summary(PairMoments.of(np.zeros((size, 0))), [[] for _ in text])

    def merge_to_batch(summaries: Iterable[Summary]) -> Iterator[pa.RecordBatch]:
        total = reduce(Summary.merge, summaries, empty_summary)
        yield pa.RecordBatch.from_pylist([total.as_row()], arrow_schema)

    input_df = rows.select(*_build_input_columns(numeric, text))
    summarise = partial(_summarise_batch, size)
    task_summaries = input_df.mapInArrow(
        lambda batches: merge_to_batch(map(summarise, batches)), SUMMARY_DDL
    )
    # Rebalance the per-task summaries by size, then reduce each partition to a single summary.
    merged_df = task_summaries.hint("rebalance").mapInArrow(
        lambda batches: merge_to_batch(_deserialize_summaries(batches)), SUMMARY_DDL
    )
    return reduce(
        Summary.merge,
        _deserialize_summaries(merged_df.toArrow().to_batches()),
        empty_summary,
    )


def report_by_group(
    rows: DataFrame,
    group: str,
    numeric: Sequence[str],
    text: Sequence[str],
    build_report: Callable[[Summary], Iterable[Sequence]],
    ddl: str,
) -> DataFrame:
    """Apply ``build_report`` to the summary of each ``group`` value, including null.

    The result has the ``group`` column followed by the columns in ``ddl``. Any number of groups
    takes one scan, and each task holds one summary in memory at a time. Each task shuffles a single
    row per group, regardless of the group's size.
    """
    group_field = StructField("_group", rows.schema[group].dataType)
    key = col("_group").cast("string").cast("binary").alias("_key")

    def aggregate_partitions(
        df: DataFrame, summarise: Callable, to_rows: Callable, ddl: str
    ) -> DataFrame:
        fields = StructType.fromDDL(ddl)
        row_type = pa.struct(to_arrow_schema(fields))

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, runs in groupby(
                _split_batches_by_key(batches), lambda run: run["_key"][0].as_py()
            ):
                group_value, total = None, None
                for run in runs:
                    group_value = run["_group"][0]
                    run_summary = summarise(run.drop_columns(["_key", "_group"]))
                    total = run_summary if total is None else total.merge(run_summary)
                output_rows = pa.array(map(tuple, to_rows(total)), row_type)
                batch = pa.RecordBatch.from_struct_array(output_rows)
                yield batch.add_column(0, "_group", pa.repeat(group_value, len(batch)))

        sorted_df = df.sortWithinPartitions("_group").select(key, "*")
        return sorted_df.mapInArrow(
            process_partition, StructType([group_field, *fields])
        )

    def merge_summaries(batch: pa.RecordBatch) -> Summary:
        return reduce(Summary.merge, _deserialize_summaries([batch]))

    def serialize(summary: Summary) -> list:
        return [summary.as_row().values()]

    input_df = rows.select(
        col(f"`{group}`").alias("_group"), *_build_input_columns(numeric, text)
    )
    if isinstance(group_field.dataType, FloatType | DoubleType):
        # Add 0 to normalise -0.0 to 0.0: they are the same group but cast to different strings.
        input_df = input_df.withColumn(
            "_group", col("_group") + lit(0).cast(group_field.dataType)
        )
    task_summaries = aggregate_partitions(
        input_df, partial(_summarise_batch, len(numeric)), serialize, SUMMARY_DDL
    )
    task_summaries = task_summaries.withColumn(
        "_block", floor(spark_partition_id() / _TASKS_PER_MERGE)
    )
    block_summaries = aggregate_partitions(
        task_summaries.repartition("_group", "_block").drop("_block"),
        merge_summaries,
        serialize,
        SUMMARY_DDL,
    )
    return aggregate_partitions(
        block_summaries.repartition("_group"), merge_summaries, build_report, ddl
    ).withColumnRenamed("_group", group)


def _build_input_columns(numeric: Sequence[str], text: Sequence[str]) -> list[Column]:
    numeric_cols = (col(f"`{name}`").cast("double") for name in numeric)
    columns = [
        *numeric_cols,
        *(col(f"`{name}`").cast("string").cast("binary") for name in text),
    ]
    return [column.alias(f"c{i}") for i, column in enumerate(columns)]


def _summarise_batch(size: int, batch: pa.RecordBatch) -> Summary:
    """Summarise a batch whose first ``size`` columns are numeric and the rest text."""
    values = [column.to_numpy(zero_copy_only=False) for column in batch.columns[:size]]
    extremes = (pc.min_max(column).as_py().values() for column in batch.columns[size:])
    examples = [sorted(set(min_max) - {None}) for min_max in extremes]
    return Summary(PairMoments.of(np.reshape(values, (size, len(batch)))), examples)


def _deserialize_summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[Summary]:
    row_slices = (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
    return (Summary.of_row(*row.to_pylist()) for row in row_slices)


def _split_batches_by_key(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split each batch into runs of consecutive rows with the same ``_key``."""
    for batch in batches:
        ends = pc.run_end_encode(batch["_key"]).run_ends.to_pylist()
        yield from (batch[start:end] for start, end in pairwise([0, *ends]))


def _compute_group_moments(values: np.ndarray, counts: np.ndarray) -> PairMoments:
    """Compute moments over consecutive groups of ``counts`` rows, one per missing-value pattern."""
    starts = np.cumsum(counts) - counts
    present = np.isfinite(values)
    values, group_mask = np.where(present, values, 0.0), present[:, starts]
    low, high = (
        ufunc.reduceat(values, starts, axis=1) for ufunc in (np.minimum, np.maximum)
    )
    values -= low.repeat(counts, axis=1)
    mean_offset = np.add.reduceat(values, starts, axis=1) / counts
    values -= mean_offset.repeat(counts, axis=1)
    squares = np.add.reduceat(values * values, starts, axis=1) @ group_mask.T
    n = counts[:, None, None] * (group_mask.T[:, :, None] & group_mask.T[:, None, :])
    return _merge_moments(
        n,
        *(stat.T[:, :, None] for stat in (low, high, mean_offset)),
        squares,
        values @ values.T,
    )


def _merge_moments(
    n, low, high, mean_offset, squares: np.ndarray, products: np.ndarray
) -> PairMoments:
    """Merge groups along the first axis, given total within-group ``squares`` and ``products``."""
    non_empty, count = n > 0, n.sum(axis=0)
    lowest = np.where(non_empty, low, np.inf).min(axis=0)
    highest = np.where(non_empty, high, -np.inf).max(axis=0)
    shifted_means = (
        np.subtract(low, lowest, out=np.zeros(n.shape), where=non_empty) + mean_offset
    )
    mean = (n * shifted_means).sum(axis=0) / np.maximum(count, 1)
    deltas = shifted_means - mean
    squares = squares + (n * deltas * deltas).sum(axis=0)
    products = products + (n * deltas * deltas.swapaxes(1, 2)).sum(axis=0)
    return PairMoments(count, lowest, highest, mean, squares, products)
