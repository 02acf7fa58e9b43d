"""Compress embeddings to a few bytes each using product quantization.

Each vector is split into subvectors, and each subvector is replaced by the index of its nearest
codebook centroid (Jégou et al., "Product Quantization for Nearest Neighbor Search", 2011).
Codebooks are trained on all rows. Each k-means iteration is a single scan in which tasks compute
partial sums per centroid, so vectors are never shuffled. Integer arithmetic keeps the results
deterministic on any cluster.

Input DataFrames have ``vec_id`` and ``embedding`` columns. Rows are dropped if the vector is null
or has a null or non-finite component. Vectors, including empty ones, are zero-padded to the maximum
length, rounded up to a multiple of the number of subvectors. Duplicate rows are not removed.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, arrow_udf, lit, size

from gatecast.llm.documents import with_struct_fields
from gatecast.llm.nearest import nearest_entries
from gatecast.operators.frames import collect_bounded
from gatecast.storage import files

# Tasks emit partial sums as digits in this base so that Spark's aggregation cannot overflow.
_DIGIT_BASE = 1 << 32
# Approximate limit on the components a task processes per chunk, after zero-padding.
_COMPONENTS_PER_STEP = 1 << 21


@dataclass(frozen=True)
class Codebooks:
    """Codebooks where ``entries[part, index]`` is a centroid, in units of ``1 / scale``."""

    entries: np.ndarray
    scale: int

    def save(self, spark: SparkSession, path: str) -> None:
        """Write a new JSON file. Never overwrites, since stored codes depend on their codebooks."""
        metadata = {"scale": self.scale, "shape": self.entries.shape}
        files.create(
            spark,
            path,
            json.dumps(metadata | {"entries": self.entries.ravel().tolist()}),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Codebooks":
        """Load saved codebooks losslessly, to decode stored codes or encode new vectors."""
        data = json.loads(files.read_text(spark, path))
        entries = np.array(data["entries"], object).reshape(data["shape"])
        return cls(_to_overflow_safe_integers(entries), data["scale"])

    def encode(self, vectors: DataFrame) -> DataFrame:
        """Return valid rows with their ``code`` (one byte per subvector) and squared ``error``.

        Ties go to the lower centroid index. The error is null if it overflows a long. Vectors must
        not be longer than those the codebooks were trained on.
        """

        def encode_chunk(subvectors: np.ndarray) -> pa.Array:
            matches = list(map(nearest_entries, subvectors, self.entries))
            indexes = np.column_stack([match.index for match in matches]).astype(
                np.uint8
            )
            codes = pa.array(map(bytes, indexes), pa.binary())
            errors = sum(match.distance.astype(object) for match in matches)
            errors = pa.array(np.where(errors < 2**63, errors, None), pa.int64())
            return pa.StructArray.from_arrays([codes, errors], ["code", "error"])

        @arrow_udf("code binary, error long")
        def encode_batch(batch: pa.Array) -> pa.Array:
            return pa.concat_arrays(list(map(encode_chunk, self._in_steps(batch))))

        return with_struct_fields(
            filter_valid_vectors(vectors), encode_batch("embedding")
        )

    def decode(self, code: Column | str) -> Column:
        """Reconstruct a vector from its code as an array of doubles. Null codes return null."""
        num_subvectors, _, width = self.entries.shape

        @arrow_udf("array<double>")
        def decode_batch(codes: pa.Array) -> pa.Array:
            indexes = np.frombuffer(b"".join(codes.drop_null().to_pylist()), np.uint8)
            centroids = self.entries[
                np.arange(num_subvectors), indexes.reshape(-1, num_subvectors)
            ]
            offsets = (
                np.cumsum([0, *codes.is_valid().to_pylist()], dtype=np.int32)
                * num_subvectors
                * width
            )
            values = centroids.ravel().astype(float) / self.scale
            return pa.ListArray.from_arrays(offsets, values, mask=codes.is_null())

        return decode_batch(code)

    def refined(self, vectors: DataFrame) -> "Codebooks":
        """Run one k-means iteration, moving each non-empty cluster's centroid to its floored mean."""
        num_subvectors, num_centroids, width = self.entries.shape
        shape = num_subvectors, num_centroids, width + 1

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(shape, np.int64)
            for chunk in (
                chunk for batch in batches for chunk in self._in_steps(batch.column(0))
            ):
                totals = totals + np.stack(
                    list(map(_sum_by_centroid, chunk, self.entries))
                )
            yield from _split_into_digits(totals.ravel())

        partial_sums = filter_valid_vectors(vectors).select("embedding")
        partial_sums = partial_sums.mapInArrow(
            sum_partition, "cell long, place long, digit long"
        )
        digit_sums = partial_sums.groupBy("cell", "place").sum("digit").toArrow()
        cells, places, digits = (column.to_numpy() for column in digit_sums.columns)
        totals = np.zeros(shape, object)
        np.add.at(totals.ravel(), cells, digits * _DIGIT_BASE ** places.astype(object))
        sums, counts = totals[..., :-1], totals[..., -1:]
        new_centroids = np.where(
            counts > 0, sums // np.maximum(counts, 1), self.entries
        )
        return Codebooks(_to_overflow_safe_integers(new_centroids), self.scale)

    def _in_steps(self, vectors: pa.Array) -> Iterator[np.ndarray]:
        """Yield subvectors in chunks so that padding to one long vector cannot exhaust memory."""
        num_subvectors, _, width = self.entries.shape
        chunk_size = _COMPONENTS_PER_STEP // max(num_subvectors * width, 1) + 1
        for start in range(0, max(len(vectors), 1), chunk_size):
            yield _split_into_subvectors(
                vectors[start : start + chunk_size], num_subvectors, width, self.scale
            )


@dataclass(frozen=True)
class ProductQuantizer:
    """Trains ``parts`` codebooks of ``entries`` centroids each on ``floor(scale * component)``."""

    parts: int = 4
    entries: int = 256
    rounds: int = 4
    scale: int = 1024

    def __post_init__(self) -> None:
        if self.parts < 1 or not 1 <= self.entries <= 256:
            raise ValueError(
                "Needs at least one part, and from 1 to 256 entries to fit a byte."
            )

    def fit(self, vectors: DataFrame) -> Codebooks:
        """Seed the centroids from up to ``entries`` rows with the smallest IDs, then run k-means.

        Ties on ID are broken by embedding. Empty input produces codebooks with no centroids.
        """
        valid_vectors = filter_valid_vectors(vectors)
        (max_length,) = valid_vectors.agg(F.max(size("embedding"))).first()
        width = -(-(max_length or 0) // self.parts)
        seed_df = (
            valid_vectors.orderBy("vec_id", "embedding")
            .limit(self.entries)
            .select("embedding")
        )
        seeds = collect_bounded(seed_df, self.entries)["embedding"].combine_chunks()
        codebooks = Codebooks(
            _split_into_subvectors(seeds, self.parts, width, self.scale), self.scale
        )
        for _ in range(self.rounds if len(seeds) else 0):
            codebooks = codebooks.refined(vectors)
        return codebooks


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows whose embedding is non-null and has only non-null, finite components."""
    # A null component makes arrays_overlap return null, so the filter drops that row too.
    non_finite = lit([float("nan"), float("inf"), float("-inf")])
    non_finite = non_finite.cast(vectors.schema["embedding"].dataType)
    return vectors.filter(~arrays_overlap("embedding", non_finite))


def _split_into_subvectors(
    vectors: pa.Array, num_subvectors: int, width: int, scale: int
) -> np.ndarray:
    """Zero-pad and scale vectors into an integer array of shape (num_subvectors, rows, width)."""
    lengths = vectors.value_lengths().to_numpy()
    if lengths.max(initial=0) > num_subvectors * width:
        raise ValueError(
            f"A vector has {lengths.max()} components, the codebooks {num_subvectors * width}."
        )
    padded = np.zeros((len(vectors), num_subvectors * width))
    padded[np.arange(num_subvectors * width) < lengths[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return _to_overflow_safe_integers(
        np.floor(padded * scale)
        .reshape(len(vectors), num_subvectors, width)
        .swapaxes(0, 1)
    )


def _to_overflow_safe_integers(values: np.ndarray) -> np.ndarray:
    """Convert to int64 if per-task sums cannot overflow, otherwise to arbitrary-precision ints."""
    if np.abs(values).max(initial=0) < 2**31:
        return values.astype(np.int64, order="C")
    return np.frompyfunc(int, 1, 1)(values)


def _sum_by_centroid(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Return the sum of each centroid's assigned points, with their count in the last column."""
    augmented_points = np.column_stack([points, np.ones(len(points), points.dtype)])
    totals = np.zeros((len(entries), augmented_points.shape[1]), points.dtype)
    np.add.at(totals, nearest_entries(points, entries).index, augmented_points)
    return totals


def _split_into_digits(totals: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Yield the signed digits of the nonzero totals. Typical totals need only one digit."""
    place, half_base = 0, _DIGIT_BASE // 2
    while len(cells := np.flatnonzero(totals)):
        digits = (totals + half_base) % _DIGIT_BASE - half_base
        columns = [cells, np.full(len(cells), place), digits[cells].astype(np.int64)]
        yield pa.record_batch(columns, ["cell", "place", "digit"])
        totals = (totals - digits) // _DIGIT_BASE
        place = place + 1
