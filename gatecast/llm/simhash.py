"""Detect near-duplicate documents by the Hamming distance between SimHash fingerprints.

Distinct fingerprints are bucketed by Golay-code keys, candidates are verified by exact Hamming
distance, and the resulting edges are grouped into connected components. No match within the
distance threshold is missed, and exact duplicates are never expanded into pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    pmod,
    reverse,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from gatecast.llm.columns import index_range, shingle_hashes
from gatecast.llm.components import connected_components
from gatecast.llm.documents import (
    DOC_KEY_COLUMNS,
    select_keyed_text,
    unique_column_name,
    join_doc_attributes,
)
from gatecast.llm.golay import choose_exact_block_count, search_keys
from gatecast.storage.shared import materialize, scratch, workspace

# Fingerprints are small but explode into many keys, so partition by row count rather than byte size.
_FINGERPRINTS_PER_TASK = 16_384


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for SimHash near-duplicate detection.

    ``width`` is the shingle size in words, and ``max_distance`` is the largest Hamming distance
    that counts as a match. The other settings affect only performance. Buckets with more than
    ``tile_rows`` fingerprints are split into tiles and verified in parallel. Increasing
    ``exact_blocks`` produces more and longer keys, and therefore smaller buckets; by default it is
    chosen from the number of distinct fingerprints.
    """

    width: int = 4
    max_distance: int = 4
    exact_blocks: int | None = None
    tile_rows: int = 2048


def compute_fingerprints(docs: DataFrame, width: int = 4) -> DataFrame:
    """Return each document's key and 64-bit ``fingerprint``, the bitwise majority of its shingle hashes.

    ASCII letters are lowercased first. Text with no words has fingerprint 0.
    """
    lowercase_text = translate("text", ascii_uppercase, ascii_lowercase)
    hashes_df = select_keyed_text(docs).select(
        *DOC_KEY_COLUMNS,
        explode_outer(shingle_hashes(lowercase_text, width)).alias("hash"),
    )
    # Each sum packs the counters for two bit positions into the two halves of a long.
    sum_exprs = (
        f"sum(shiftrightunsigned(hash, {bit}) & {1 << 32 | 1})" for bit in range(32)
    )
    bit_sums_df = hashes_df.groupBy(*DOC_KEY_COLUMNS).agg(
        F.count("hash").alias("n"), expr(f"array({', '.join(sum_exprs)})").alias("sums")
    )
    bit_counts = concat(
        transform("sums", lambda packed: packed.bitwiseAND(2**32 - 1)),
        transform("sums", lambda packed: shiftrightunsigned(packed, 32)),
    )
    fingerprint = aggregate(
        reverse(bit_counts),
        lit(0).cast("long"),
        lambda acc, count: shiftleft(acc, 1)
        + when(2 * count > col("n"), 1).otherwise(0),
    )
    return bit_sums_df.select(*DOC_KEY_COLUMNS, fingerprint.alias("fingerprint"))


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges ``(a, b)`` that connect near duplicates among distinct ``fingerprint`` values.

    The edges form the same connected components as the full set of matching pairs, with fewer
    edges than members per bucket. Oversized buckets are split into slices, and each pair of slices
    is compared in its own tile.
    """
    n_fingerprints = fingerprints_df.count()
    parallelism = fingerprints_df.sparkSession.sparkContext.defaultParallelism
    exact_blocks = config.exact_blocks or choose_exact_block_count(
        n_fingerprints, config.max_distance
    )
    bucket_keys = search_keys(col("fingerprint"), config.max_distance, exact_blocks)
    repartitioned_df = fingerprints_df.repartition(
        max(n_fingerprints // _FINGERPRINTS_PER_TASK, parallelism), "fingerprint"
    )
    keyed_df = repartitioned_df.select("fingerprint", explode(bucket_keys).alias("key"))
    n_slices = ceil(col("count") / config.tile_rows).cast("int").alias("slices")
    candidate_buckets_df = materialize(
        keyed_df.groupBy("key").count().filter("count > 1").select("key", n_slices)
    )
    keyed_df = keyed_df.join(candidate_buckets_df, "key")
    slice_id = pmod(xxhash64("fingerprint"), "slices").cast("int").alias("own")
    replicated_df = keyed_df.select(
        "key", "fingerprint", slice_id, explode(index_range(col("slices"))).alias("met")
    )
    tile_id = xxhash64("key", least("own", "met"), greatest("own", "met"))
    tiles_df = replicated_df.groupBy(tile_id).agg(
        collect_list("fingerprint").alias("members")
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = set()
            for members in batch.column(0):
                edges.update(
                    _find_spanning_edges(members.values.to_numpy(), config.max_distance)
                )
            pairs = np.array(list(edges), np.int64).reshape(-1, 2)
            yield pa.record_batch([pairs[:, 0], pairs[:, 1]], ["a", "b"])

    return (
        tiles_df.select("members")
        .filter(size("members") > 1)
        .mapInArrow(verify_candidates, "a long, b long")
    )


def with_components(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Add ``fingerprint`` and ``component_id``, the id of the earliest document in the component.

    Texts with no words are not special-cased, so they all fall into one component.
    """
    return join_doc_attributes(
        docs,
        _compute_components(docs, config),
        lambda attributes: {
            "fingerprint": attributes.fingerprint,
            "component_id": attributes.first.doc_id,
        },
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the earliest document of each component unchanged, and drop any duplicate rows of it."""
    components_df = _compute_components(docs, config)
    earliest_keys_df = components_df.filter(
        struct(*DOC_KEY_COLUMNS).eqNullSafe(col("first"))
    ).select(*DOC_KEY_COLUMNS)
    key_column = unique_column_name("key")
    earliest_docs_df = join_doc_attributes(
        docs, earliest_keys_df, lambda key: {key_column: key}, "inner"
    )
    return earliest_docs_df.dropDuplicates([key_column]).drop(key_column)


def _compute_components(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each document's key and fingerprint, with its component's earliest key as ``first``."""
    with scratch(docs.sparkSession) as materialize_temp:
        fingerprints_df = materialize_temp(compute_fingerprints(docs, config.width))
        distinct_df = materialize_temp(
            fingerprints_df.groupBy("fingerprint").agg(
                F.min(struct(*DOC_KEY_COLUMNS)).alias("first")
            )
        )
        with workspace(docs.sparkSession):
            roots_df = connected_components(
                find_near_duplicate_edges(distinct_df, config)
            ).toDF("fingerprint", "root")
            with_roots_df = distinct_df.join(roots_df, "fingerprint", "left")
            with_roots_df = materialize_temp(
                with_roots_df.withColumn("root", coalesce("root", "fingerprint"))
            )
        # Materialize both sides of these joins so Spark can split the skewed partition of a huge component.
        earliest_keys_df = materialize_temp(
            with_roots_df.groupBy("root").agg(F.min("first").alias("first"))
        )
        labels_df = materialize_temp(
            with_roots_df.drop("first").join(earliest_keys_df, "root").drop("root")
        )
        return materialize(fingerprints_df.join(labels_df, "fingerprint"))


def _find_spanning_edges(
    fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[int, int]]:
    """Yield an edge from the smallest fingerprint in each component to every other member.

    Two fingerprints are adjacent if their Hamming distance is at most ``max_distance``.
    """
    unvisited = np.sort(fingerprints)
    while len(unvisited) > 1:
        root, unvisited = int(unvisited[0]), unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_neighbor = (
                np.bitwise_count((unvisited ^ frontier.pop()).view(np.uint64))
                <= max_distance
            )
            if is_neighbor.any():
                neighbors, unvisited = (
                    unvisited[is_neighbor].tolist(),
                    unvisited[~is_neighbor],
                )
                frontier += neighbors
                yield from ((root, neighbor) for neighbor in neighbors)
