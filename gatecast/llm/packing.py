"""Best-fit packing of pieces into training sequences, planned from a histogram of piece lengths.

Pieces of equal length are interchangeable, so best-fit decreasing can be run on counts (Krell et
al., "Efficient Sequence Packing without Cross-contamination", 2021). The histogram and the plan
grow only with the sequence length. Each piece is then assigned a slot by its rank among pieces of
the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    lit,
    pmod,
    row_number,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from gatecast.llm.documents import unique_column_name
from gatecast.operators.frames import create_local_df
from gatecast.storage.shared import materialize


class SlotRun(NamedTuple):
    """A run of slots for ``pieces`` pieces of the same length, starting at ``first_rank``.

    The slots span consecutive sequences, with ``per_sequence`` in each, starting at ``offset``.
    """

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRun]:
    """Run best-fit decreasing on ``histogram[length]`` pieces of each length from 1 to ``capacity``.

    Sequences with the same layout are processed together as a block of consecutive ids.
    """
    blocks: list[tuple[int, int, int]] = (
        []
    )  # free space, first sequence id, number of sequences
    runs, n_sequences = [], 0
    for length in sorted(histogram, reverse=True):
        n_placed = 0
        while (n_remaining := histogram[length] - n_placed) > 0:
            best_fit_index = bisect_left(blocks, (length,))
            if best_fit_index < len(blocks):
                free_space, first_sequence, block_size = blocks.pop(best_fit_index)
            else:
                free_space = capacity
                first_sequence = n_sequences
                block_size = -(-n_remaining // (capacity // length))
                n_sequences += block_size
            # A sequence remains the best fit after receiving a piece, so add as many as fit.
            per_sequence = min(free_space // length, n_remaining)
            n_used = min(block_size, n_remaining // per_sequence)
            runs.append(
                SlotRun(
                    length,
                    n_placed,
                    n_used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            n_placed += n_used * per_sequence
            if free_space > per_sequence * length:
                insort(
                    blocks, (free_space - per_sequence * length, first_sequence, n_used)
                )
            if block_size > n_used:
                insort(
                    blocks, (free_space, first_sequence + n_used, block_size - n_used)
                )
    return runs


def pack_pieces(pieces: DataFrame, capacity: int = 2048, epochs: int = 1) -> DataFrame:
    """Add a ``sequence_id`` and an ``offset`` to pieces with ``doc_id``, ``piece`` and ``length``.

    Every row gets its own slot, including duplicate rows. Sequences are numbered from 0 and filled
    without gaps, deterministically on any cluster. A length that is null, below 1 or above
    ``capacity`` raises ``ValueError``. All columns are materialized and shuffled once, so drop
    unneeded columns first.

    With multiple ``epochs``, pieces also need a ``copy`` index. Copies are assigned to epochs
    round-robin, and each epoch fills its own sequences, numbered after those of the previous epoch.
    """
    name_hints = ("kind", "size", "slice", "before", "rank", "run")
    temp_names = {hint: unique_column_name(hint) for hint in name_hints}
    group_key, group_size, salt, rank_offset, rank, run = map(col, temp_names.values())
    # Pieces with the same epoch and length are interchangeable, so they share a group key (`kind`).
    length = col("length")
    keys_per_epoch = capacity + 1
    epoch = pmod("copy", lit(epochs)) if epochs > 1 else lit(0)
    group_key_expr = when(
        length.between(1, capacity), coalesce(epoch, lit(0)) * keys_per_epoch + length
    )
    spark = pieces.sparkSession
    pieces = materialize(pieces.withColumn(temp_names["kind"], group_key_expr))
    histogram = dict(pieces.groupBy(group_key).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )

    plan, n_sequences = [], 0
    for base_key in range(0, epochs * keys_per_epoch, keys_per_epoch):
        epoch_histogram = {
            key - base_key: count
            for key, count in histogram.items()
            if base_key < key < base_key + keys_per_epoch
        }
        epoch_start = n_sequences
        for slot_run in plan_slots(epoch_histogram, capacity):
            slot_run = slot_run._replace(
                first_sequence=epoch_start + slot_run.first_sequence
            )
            plan.append((base_key + slot_run.length, *slot_run))
            n_sequences = max(
                n_sequences,
                slot_run.first_sequence + slot_run.pieces // slot_run.per_sequence,
            )

    def broadcast_lookup(rows, fields: tuple[str, ...], struct_name: str) -> DataFrame:
        lookup_df = create_local_df(
            spark, rows, ", ".join(f"{field} long" for field in fields)
        )
        return broadcast(lookup_df.select(struct("*").alias(struct_name)))

    group_sizes = broadcast_lookup(
        histogram.items(), ("kind", "pieces"), temp_names["size"]
    )
    # Salt each group of n pieces into sqrt(n) slices so that ranking a common length avoids skew.
    salt_expr = pmod(xxhash64("doc_id", "piece", epoch), ceil(sqrt(group_size.pieces)))
    salted = pieces.join(group_sizes, group_key == group_size.kind).withColumn(
        temp_names["slice"], salt_expr
    )

    slice_counts = salted.groupBy(group_key.alias("kind"), salt.alias("slice")).count()
    cumulative_count = F.sum("count").over(Window.partitionBy("kind").orderBy("slice"))
    rank_offsets = slice_counts.select(
        "kind", "slice", (cumulative_count - col("count")).alias("pieces")
    )
    rank_offsets = rank_offsets.select(struct("*").alias(temp_names["before"]))
    rank_in_slice = row_number().over(
        Window.partitionBy(group_key, salt).orderBy("doc_id", "piece")
    )
    ranked = salted.join(
        rank_offsets, (group_key == rank_offset.kind) & (salt == rank_offset.slice)
    )
    ranked = ranked.withColumn(
        temp_names["rank"], rank_offset.pieces + rank_in_slice - 1
    )

    slot = rank - run.first_rank
    runs = broadcast_lookup(plan, ("kind", *SlotRun._fields), temp_names["run"])
    placed = ranked.join(
        runs, (group_key == run.kind) & (slot >= 0) & (slot < run.pieces)
    )
    output_columns = {
        "sequence_id": run.first_sequence
        + call_function("div", slot, run.per_sequence),
        "offset": run.offset + slot % run.per_sequence * length,
    }
    return placed.withColumns(output_columns).drop(*temp_names.values())


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    ids = array_join(col("parts.ids").cast("array<string>"), "").cast("binary")
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
    )
