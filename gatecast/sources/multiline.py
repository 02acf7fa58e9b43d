"""Distributed parsing of CSV records with line breaks in quoted fields, for files of any size.

Spark's built-in ``multiLine`` reader assigns a whole file to one task, because a task that starts
mid-file cannot tell whether it is inside quotes. Here each file split guesses its initial quote
state from its first lines, assembles its records locally, and reports its final state for both
possible initial states (Ge et al., "Speculative Distributed CSV Data Parsing for Big Data
Analytics", 2019). Chaining these transitions gives every split's actual initial state, and only
splits that guessed wrong are reparsed. Only fragments of the few records that cross a split
boundary are shuffled.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain, groupby, pairwise
from operator import itemgetter
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    length,
    lit,
    octet_length,
    sort_array,
    struct,
    substring,
    substring_index,
    when,
)

from gatecast.operators.frames import collect_bounded
from gatecast.session import default_settings, register_pickle_by_value
from gatecast.sources.dialect import Dialect
from gatecast.sources.headers import RejectedFilesError
from gatecast.storage.shared import materialize

register_pickle_by_value(__name__)

# Each split emits a quote state row after its records. `opens` and `stays` indicate whether the text
# ends inside quotes when it starts outside or inside them, respectively. `assumed` is the initial
# state used to parse the split, or null if speculative parsing was aborted.
_QUOTE_STATE_COLUMNS = ("opens", "stays", "assumed")
_ASSEMBLED_SCHEMA = (
    "uri string, split long, position long, text binary, begins boolean, ends boolean, "
    "opens boolean, stays boolean, assumed boolean"
)

# Prevents a wrong guess or an unclosed quote from buffering the rest of a split as one record.
_MAX_LOOKAHEAD_BYTES = 1 << 20


def parse_multiline_records(
    text_df: DataFrame, dialect: Dialect, max_splits: int
) -> DataFrame:
    """Return each record's ``uri``, ``position`` and ``line``, given text split on LF only.

    Records end at LF, CRLF or CR, and line breaks inside quotes are preserved. A position is the
    split's byte offset plus the record's index within the split. A file that ends inside a quoted
    field is rejected with an error naming the file. Records are materialized in shared storage so
    they are assembled only once. Filtering on ``may_be_header`` skips pages with no candidate header.
    """
    spark = text_df.sparkSession
    content = col("text")
    is_complete = col("begins") & col("ends")
    text_columns = {
        "line": when(is_complete, _strip_line_terminator(content)),
        "part": when(~is_complete, content.cast("string")),
    }
    has_header_column = dialect.header_column is not None
    may_be_header = dialect.is_header(col("line")) if has_header_column else lit(True)

    def materialize_records(df: DataFrame) -> DataFrame:
        return materialize(df.withColumn("may_be_header", may_be_header))

    def parse_splits(
        splits_df: DataFrame, flips: Mapping[str, list[int]] | None
    ) -> DataFrame:
        assembled_df = _annotate_lines(splits_df, dialect).mapInArrow(
            lambda batches: _assemble_records(batches, flips), _ASSEMBLED_SCHEMA
        )
        return materialize_records(assembled_df.withColumns(text_columns).drop("text"))

    # Split sizes depend on the core count. Pin it so a lost executor cannot change them between passes.
    cores = str(spark.sparkContext.defaultParallelism)
    with default_settings(spark, {"spark.sql.files.minPartitionNum": cores}):
        parsed_df = parse_splits(text_df, None)
        flips, misparsed_splits = _find_quote_state_flips(parsed_df, max_splits)
        if misparsed_splits:
            reparse_df = text_df.filter(
                _is_in_splits(
                    misparsed_splits,
                    "_metadata.file_path",
                    "_metadata.file_block_start",
                )
            )
            parsed_df = parsed_df.filter(
                ~_is_in_splits(misparsed_splits, "uri", "split")
            ).union(parse_splits(reparse_df, flips))

    records_df = parsed_df.dropna(subset="line").select(
        "uri", "position", "line", "may_be_header"
    )
    return (
        records_df.union(materialize_records(_merge_cross_split_records(parsed_df)))
        if flips
        else records_df
    )


def _is_in_splits(
    splits: Iterable[tuple[str, int]], uri_column: str, split_column: str
) -> Column:
    """Match the file URI and split offset in a single predicate.

    A separate predicate on the URI would trigger file pruning and shift the split boundaries.
    """
    return concat_ws(" ", uri_column, split_column).isin(
        [f"{uri} {start}" for uri, start in splits]
    )


def _merge_cross_split_records(parsed_df: DataFrame) -> DataFrame:
    """Reassemble records that span multiple splits from their fragments."""
    # A split has at most two fragments, so this window is tiny relative to the file. A compressed
    # split may have more records than bytes, so position alone is not a sufficient sort key.
    window = Window.partitionBy("uri").orderBy("split", "position")
    record_start = F.max(when(col("begins"), struct("split", "position"))).over(window)
    fragments_df = parsed_df.filter(col("part").isNotNull()).withColumn(
        "start", record_start
    )
    sorted_fragments = sort_array(collect_list(struct("split", "position", "part")))
    merged_df = fragments_df.groupBy("uri", "start").agg(
        array_join(sorted_fragments["part"], "").alias("text")
    )
    line = _strip_line_terminator(col("text").cast("binary"))
    return merged_df.select("uri", "start.position", line.alias("line"))


def _strip_line_terminator(record: Column) -> Column:
    """Drop the line terminator and cast to string. Slicing as binary avoids counting characters."""
    terminator_length = when(record.cast("string").endswith("\r\n"), 2).otherwise(1)
    return substring(record, 1, length(record) - terminator_length).cast("string")


def _annotate_lines(text_df: DataFrame, dialect: Dialect) -> DataFrame:
    """Return each line with its terminator, ``split`` offset and quote state transitions."""
    terminated_line = concat("value", lit("\n"))
    line = col("text")
    bytes_before_cr = octet_length(substring_index("value", "\r", 1))
    has_bare_cr = bytes_before_cr < octet_length("value") - 1
    split_lines = when(
        has_bare_cr, F.split(terminated_line, r"(?<=\r)(?!\n)")
    ).otherwise(array(terminated_line))
    lines_df = text_df.select(
        "_metadata.file_path", "_metadata.file_block_start", explode(split_lines)
    )
    transitions = {
        "opens": dialect.ends_in_quotes(line),
        "stays": dialect.ends_in_quotes(line, True),
    }
    return lines_df.toDF("uri", "split", "text").withColumns(
        transitions | {"text": line.cast("binary")}
    )


def _find_quote_state_flips(
    parsed_df: DataFrame, max_splits: int
) -> tuple[dict[str, list[int]], list[tuple[str, int]]]:
    """Return, per file, the splits whose final quote state differs from their initial state.

    Also return the splits that were not parsed with the correct initial state and need reparsing.
    """
    split_states_df = parsed_df.filter(col("opens").isNotNull()).select(
        "uri", "split", *_QUOTE_STATE_COLUMNS
    )
    flips: dict[str, list[int]] = {}
    misparsed_splits = []
    for split_state in (
        collect_bounded(split_states_df, max_splits).sort_by("split").to_pylist()
    ):
        file_flips = flips.setdefault(split_state["uri"], [])
        starts_in_quotes = len(file_flips) % 2 == 1
        if split_state["assumed"] != starts_in_quotes:
            misparsed_splits.append((split_state["uri"], split_state["split"]))
        if split_state["stays" if starts_in_quotes else "opens"] != starts_in_quotes:
            file_flips.append(split_state["split"])
    if unclosed_quote_paths := [
        unquote(uri) for uri, file_flips in flips.items() if len(file_flips) % 2
    ]:
        raise RejectedFilesError(unclosed_quote_paths, "ends inside a quoted field")
    return {
        uri: file_flips for uri, file_flips in flips.items() if file_flips
    }, misparsed_splits


def _assemble_records(
    batches: Iterator[pa.RecordBatch], flips: Mapping[str, list[int]] | None
) -> Iterator[pa.RecordBatch]:
    """Yield each split's records, followed by its quote state row.

    If ``flips`` is None, the initial quote state is guessed. The first record may begin before the
    split, and the last may end after it.
    """
    for (uri, split), split_batches in _group_by_split(batches):
        first_batch = next(split_batches)
        if flips is None:
            starts_in_quotes = split > 0 and _guess_starts_in_quotes(first_batch)
        else:
            starts_in_quotes = bisect_left(flips.get(uri, ()), split) % 2 == 1
        position = split
        pending_lines = pa.array([], pa.binary())
        end_states, assumed_state = (False, True), starts_in_quotes
        for batch in chain([first_batch], split_batches):
            states = [
                _compute_quote_states(batch, end_state) for end_state in end_states
            ]
            end_states = [bool(line_states[-1]) for line_states in states]
            if flips is None and pending_lines.nbytes > _MAX_LOOKAHEAD_BYTES:
                assumed_state = None
                continue
            record_end_indices = np.flatnonzero(~states[starts_in_quotes])
            offsets = np.append(0, len(pending_lines) + record_end_indices + 1).astype(
                np.int32
            )
            lines = pa.concat_arrays([pending_lines, batch["text"].cast(pa.binary())])
            records = _build_record_batch(
                uri, split, position, lines, offsets, starts_in_quotes, True
            )
            yield records
            position = position + len(records)
            pending_lines = lines[offsets[-1] :]
        if len(pending_lines):
            offsets = np.array([0, len(pending_lines)], np.int32)
            yield _build_record_batch(
                uri, split, position, pending_lines, offsets, starts_in_quotes, False
            )
        split_state = {
            "opens": end_states[0],
            "stays": end_states[1],
            "assumed": assumed_state,
        }
        yield pa.RecordBatch.from_pylist(
            [{"uri": uri, "split": split, **split_state}], records.schema
        )


def _guess_starts_in_quotes(lines: pa.RecordBatch) -> bool:
    """Guess whether a split starts inside a quoted field.

    Use quote parity to work back from the first line whose final state is independent of its initial
    state. This is correct unless an unquoted field contains quotes. Return False if no line qualifies.
    """
    sync_index = pc.index(pc.equal(lines["opens"], lines["stays"]), True).as_py()
    if sync_index < 0:
        return False
    quote_count = pc.sum(
        pc.count_substring(lines["text"][: sync_index + 1], '"')
    ).as_py()
    return lines["opens"][sync_index].as_py() != (quote_count % 2 == 1)


def _build_record_batch(
    uri: str,
    split: int,
    position: int,
    lines: pa.Array,
    offsets: np.ndarray,
    starts_in_quotes: bool,
    is_terminated: bool,
) -> pa.RecordBatch:
    indices = np.arange(len(offsets) - 1)
    is_continuation = starts_in_quotes and position == split
    return pa.record_batch(
        {
            "uri": pa.repeat(uri, len(indices)),
            "split": pa.repeat(split, len(indices)),
            "position": position + indices,
            "text": pc.binary_join(pa.ListArray.from_arrays(offsets, lines), b""),
            "begins": indices >= is_continuation,
            "ends": np.full(len(indices), is_terminated),
            **dict.fromkeys(_QUOTE_STATE_COLUMNS, pa.nulls(len(indices), pa.bool_())),
        }
    )


def _group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, Iterator]]:
    """Group a task's lines by ``(uri, split)``, yielding each key with its batch slices."""

    def slice_by_split(batch: pa.RecordBatch) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        keys = batch["uri"], batch["split"]
        change_indices = pc.indices_nonzero(
            pc.or_(*(pc.not_equal(key[1:], key[:-1]) for key in keys))
        )
        for start, end in pairwise(
            [0, *(i + 1 for i in change_indices.to_pylist()), len(batch)]
        ):
            yield tuple(key[start].as_py() for key in keys), batch[start:end]

    keyed_slices = (
        keyed_slice
        for batch in batches
        if len(batch)
        for keyed_slice in slice_by_split(batch)
    )
    return (
        (key, map(itemgetter(1), group))
        for key, group in groupby(keyed_slices, itemgetter(0))
    )


def _compute_quote_states(lines: pa.RecordBatch, starts_in_quotes: bool) -> np.ndarray:
    """Return whether each line ends inside quotes. A line preserves, toggles or sets the state."""
    transitions = (
        lines[name].to_numpy(zero_copy_only=False) for name in ("opens", "stays")
    )
    opens, stays = (
        np.append(starts_in_quotes, transition) for transition in transitions
    )
    toggle_parity = np.logical_xor.accumulate(opens & ~stays)
    last_set_index = np.maximum.accumulate(
        np.where(opens == stays, np.arange(len(opens)), 0)
    )
    return (opens[last_set_index] ^ toggle_parity[last_set_index] ^ toggle_parity)[1:]
