"""Byte-level exact substring deduplication using a sharded suffix array.

Only suffixes with the same first ``length`` bytes need to be compared. They are therefore sharded
by an anchor (minimizer) of those bytes, and each shard is sorted by the difference-cover algorithm.

1. Texts are split into segments, each a run of windows with the same anchor. A segment with a
   unique anchor contains no duplicates, so its bytes are never shuffled.
2. Identical segments are deduplicated to the earliest, within each task and then across tasks. A
   hot anchor that still has too many segments is split by re-segmenting them with wider anchors.
3. Each shard sorts its suffixes and compares neighbours to find each window's first occurrence.
4. All remaining windows of the candidate segments from step 1 are duplicates.

Hashes only determine where a window is compared, never whether it is equal to another.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    flatten,
    get,
    lit,
    pmod,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from gatecast.llm.columns import index_range, bind_once, null_to_empty
from gatecast.llm.documents import (
    DOC_KEY_COLUMNS,
    select_keyed_text,
    join_doc_attributes,
)
from gatecast.llm.minimizers import find_minimizer_segments
from gatecast.llm.suffix_array import find_first_occurrences
from gatecast.storage.shared import materialize, scratch

# Average number of segments per shard, and the maximum that a single anchor may contribute.
SHARD_ROWS = 4096
MAX_PASSAGE_LENGTH = 30_000

_ROWS_PER_BATCH = 256
_RANGE_DDL = "doc_id long, tie long, start long, end long"
_SPANS_DDL = "array<struct<start:long,end:long>>"


def remove_repeated_passages(
    docs: DataFrame, length: int = 100, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Find all bytes covered by a ``length``-byte window that also occurs at an earlier position.

    Adds ``removed``, the maximal spans of such bytes as ``(start, end)`` offsets in the UTF-8 text,
    and ``kept``, the remaining bytes. ``kept`` is binary because a span may end inside a character.
    Matches may overlap but never cross documents, and are evaluated against the original input.
    Nothing is removed from null texts or texts shorter than ``length``. ``shard_rows`` affects only
    performance.
    """
    if not 2 <= length <= MAX_PASSAGE_LENGTH:
        raise ValueError(f"Passages must have from 2 to {MAX_PASSAGE_LENGTH} bytes.")

    def build_output_columns(doc_attrs: Column) -> dict[str, Column]:
        removed = coalesce(doc_attrs.spans, array().cast(_SPANS_DDL))
        return {
            "removed": removed,
            "kept": _remove_spans(null_to_empty("text").cast("binary"), removed),
        }

    return join_doc_attributes(
        docs, _find_repeated_spans(docs, length, shard_rows), build_output_columns
    )


def _find_repeated_spans(docs: DataFrame, length: int, shard_rows: int) -> DataFrame:
    anchor_widths = sorted({max(length // 3, 1), length * 4 // 5, length})
    texts = docs.select(col("doc_id").cast("long"), "text")
    with scratch(docs.sparkSession) as store:
        candidates = _find_candidate_segments(texts, length, anchor_widths[0], store)
        pending = join_doc_attributes(
            texts,
            candidates,
            lambda doc_attrs: {"tie": doc_attrs.tie, "wanted": doc_attrs.bounds},
            "inner",
        ).select(*DOC_KEY_COLUMNS, lit(0).alias("start"), _text_as_bytes(), "wanted")
        segment_dfs, n_segments = [], 0
        for width in anchor_widths:
            distinct_segments = store(_deduplicate_segments(pending, length, width))
            n_segments += distinct_segments.count()
            hot_anchors = store(
                distinct_segments.groupBy("anchor")
                .count()
                .filter(col("count") > shard_rows)
            )
            if width == length or hot_anchors.isEmpty():
                segment_dfs.append(distinct_segments)
                break
            segment_dfs.append(
                distinct_segments.join(hot_anchors, "anchor", "left_anti")
            )
            pending = distinct_segments.join(hot_anchors, "anchor", "left_semi")

        shard_id = pmod(xxhash64("anchor"), lit(n_segments // shard_rows + 1))
        shards = (
            reduce(DataFrame.unionByName, segment_dfs)
            .withColumn("shard", shard_id)
            .groupBy("shard")
        )
        first_occurrences = shards.applyInArrow(
            lambda table: _find_first_windows(table, length), _RANGE_DDL
        )
        bounds = first_occurrences.select(
            *DOC_KEY_COLUMNS, array("start", "end").alias("bounds")
        ).union(candidates)
        sorted_bounds = sort_array(flatten(collect_list("bounds")))
        spans = bounds.groupBy(*DOC_KEY_COLUMNS).agg(
            _merge_repeated_spans(sorted_bounds, length).alias("spans")
        )
        return materialize(spans.filter(size("spans") > 0))


def _text_as_bytes() -> Column:
    return col("text").cast("binary").alias("bytes")


def _find_candidate_segments(
    texts: DataFrame, length: int, width: int, store: Callable
) -> DataFrame:
    """Return each document's sorted ``bounds`` of the segments whose anchor occurs more than once."""
    doc_bytes = select_keyed_text(texts).select(*DOC_KEY_COLUMNS, _text_as_bytes())
    segment_fn = partial(_segment_batches, length=length, width=width)
    segments = doc_bytes.mapInArrow(segment_fn, f"{_RANGE_DDL}, anchor long, n int")
    # Materialize the shared anchors so that Spark can split a skewed join across tasks.
    shared_anchors = store(
        segments.groupBy("anchor")
        .agg(F.sum("n").alias("n"))
        .filter("n > 1")
        .select("anchor")
    )
    bounds = sort_array(concat(collect_set("start"), collect_set("end"))).alias(
        "bounds"
    )
    return store(
        segments.join(shared_anchors, "anchor", "left_semi")
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(bounds)
    )


def _deduplicate_segments(rows: DataFrame, length: int, width: int) -> DataFrame:
    """Split ``bytes`` into segments and keep the earliest occurrence of each distinct segment."""
    segments = rows.mapInArrow(
        partial(_contents, length=length, width=width),
        "doc_id long, tie long, start long, anchor long, bytes binary",
    )
    first_position = F.min(struct(*DOC_KEY_COLUMNS, "start")).alias("place")
    return (
        segments.groupBy("anchor", "bytes")
        .agg(first_position)
        .select("place.*", "anchor", "bytes")
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), _ROWS_PER_BATCH):
            yield batch.slice(offset, _ROWS_PER_BATCH)


def _build_keyed_batch(
    rows: pa.RecordBatch, row_indices: np.ndarray, **columns
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: rows[name].take(row_indices) for name in DOC_KEY_COLUMNS} | columns
    )


def _segment_batches(
    batches: Iterator[pa.RecordBatch], length: int, width: int
) -> Iterator[pa.RecordBatch]:
    """Yield one range per run of ``n`` consecutive segments with the same anchor.

    Merging runs keeps the output small for highly repetitive text.
    """
    for batch in _split_batches(batches):
        segments_by_row = [
            find_minimizer_segments(data.as_py(), length, width)
            for data in batch["bytes"]
        ]
        starts, ends, anchors = map(np.concatenate, zip(*segments_by_row, strict=True))
        row_indices = np.repeat(
            np.arange(len(batch)), [len(segments[0]) for segments in segments_by_row]
        )
        run_starts = np.flatnonzero((starts == 0) | (anchors != np.roll(anchors, 1)))
        run_lengths = np.diff(run_starts, append=len(starts)).astype(np.int32)
        ranges = {
            "start": starts[run_starts],
            "end": ends[run_starts + run_lengths - 1],
            "anchor": anchors[run_starts],
        }
        yield _build_keyed_batch(
            batch, row_indices[run_starts], **ranges, n=run_lengths
        )


def _contents(
    batches: Iterator[pa.RecordBatch], length: int, width: int
) -> Iterator[pa.RecordBatch]:
    """Yield each row's distinct segments, restricted to the ``wanted`` bounds if present."""
    for batch in _split_batches(batches):
        distinct_segments = {}
        for row_index, offset in enumerate(batch["start"].to_pylist()):
            data = batch["bytes"][row_index].as_py()
            segments = np.column_stack(find_minimizer_segments(data, length, width))
            if "wanted" in batch.schema.names:
                bounds = batch["wanted"][row_index].values.to_numpy()
                segments = segments[
                    np.searchsorted(bounds, segments[:, 0], "right") % 2 == 1
                ]
            for start, end, anchor in segments.tolist():
                distinct_segments.setdefault(
                    (row_index, data[start : end + length - 1]),
                    (offset + start, anchor),
                )
        row_indices, segment_bytes = zip(*distinct_segments, strict=True)
        starts, anchors = map(np.array, zip(*distinct_segments.values(), strict=True))
        segment_bytes = pa.array(segment_bytes, pa.binary())
        yield _build_keyed_batch(
            batch,
            np.array(row_indices),
            start=starts,
            anchor=anchors,
            bytes=segment_bytes,
        )


def _find_first_windows(shard: pa.Table, length: int) -> pa.Table:
    """Return the ranges of windows in a shard's segments that are first occurrences."""
    sort_keys = [(name, "ascending") for name in (*DOC_KEY_COLUMNS, "start")]
    segments = (
        shard.sort_by(sort_keys, null_placement="at_start")
        .combine_chunks()
        .to_batches()[0]
    )
    sizes = pc.binary_length(segments["bytes"]).to_numpy().astype(np.int64)
    window_counts = sizes - length + 1
    _, group_ids, group_sizes = np.unique(
        segments["anchor"], return_inverse=True, return_counts=True
    )
    singleton_rows = np.flatnonzero(group_sizes[group_ids] == 1)
    shared_rows = np.flatnonzero(group_sizes[group_ids] > 1)

    # Concatenate the segments that share an anchor with another segment, earliest first.
    data = np.frombuffer(
        b"".join(segments["bytes"].take(shared_rows).to_pylist()), np.uint8
    )
    byte_to_row = np.repeat(shared_rows, sizes[shared_rows])
    segment_offsets = np.cumsum(sizes[shared_rows]) - sizes[shared_rows]
    local_offsets = np.arange(len(data)) - np.repeat(
        segment_offsets, sizes[shared_rows]
    )
    is_first = np.zeros(len(data) + 1, np.int8)
    is_first[
        find_first_occurrences(data, local_offsets < window_counts[byte_to_row], length)
    ] = 1
    run_starts, run_ends = np.flatnonzero(np.diff(is_first, prepend=0)).reshape(-1, 2).T

    row_indices = np.append(singleton_rows, byte_to_row[run_starts])
    starts = segments["start"].to_numpy()[row_indices] + np.append(
        np.zeros_like(singleton_rows), local_offsets[run_starts]
    )
    ends = starts + np.append(window_counts[singleton_rows], run_ends - run_starts)
    return pa.Table.from_batches(
        [_build_keyed_batch(segments, row_indices, start=starts, end=ends)]
    )


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _merge_repeated_spans(bounds: Column, length: int) -> Column:
    """Return the maximal byte spans covered by duplicate windows.

    ``bounds`` holds the sorted endpoints of the candidate ranges and of the first-occurrence ranges
    nested inside them. Taken in pairs, they therefore enclose the start offsets of the duplicates.
    """

    def build_duplicate_spans(endpoints: Column) -> Column:
        pair_indices = index_range(shiftright(size(endpoints), 1))
        pairs = transform(
            pair_indices, lambda i: _span(endpoints[2 * i], endpoints[2 * i + 1])
        )
        non_empty_pairs = F.filter(pairs, lambda pair: pair.start < pair.end)
        return transform(
            non_empty_pairs, lambda pair: _span(pair.start, pair.end + (length - 1))
        )

    def merge_overlapping(spans: Column) -> Column:
        last_index = size(spans) - 1
        first_spans = F.filter(
            spans, lambda s, i: (i == 0) | (s.start > get(spans, i - 1).end)
        )
        last_spans = F.filter(
            spans, lambda s, i: (i == last_index) | (s.end < get(spans, i + 1).start)
        )
        return zip_with(
            first_spans, last_spans, lambda first, last: _span(first.start, last.end)
        )

    return bind_once(bind_once(bounds, build_duplicate_spans), merge_overlapping)


def _remove_spans(data: Column, spans: Column) -> Column:
    def concat_gaps(inputs: Column) -> Column:
        def extract_gap(i: Column) -> Column:
            start = coalesce(get(inputs.spans, i - 1).end, lit(0))
            end = coalesce(get(inputs.spans, i).start, F.length(inputs.data))
            return substring(
                inputs.data, (start + 1).cast("int"), (end - start).cast("int")
            )

        gaps = transform(
            index_range(size(inputs.spans) + 1), lambda i: extract_gap(i).cast("string")
        )
        return array_join(gaps, "").cast("binary")

    return bind_once(struct(data.alias("data"), spans.alias("spans")), concat_gaps)
