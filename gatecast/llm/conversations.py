"""Detect faults in chat logs and repair their structure at minimum edit cost.

Input tables have the columns ``conv_id``, ``turn``, ``role`` and ``text``; others are ignored. A
null role or text is treated as an empty string, and rows with a null ``conv_id`` form one
conversation. Rows are ordered by ``turn`` with nulls first, then by role and text.

Conversations are repaired in segments of bounded size, and nearly all fit in one segment. For a
longer conversation, each segment computes its transition cost from every entry state to every exit
state. A shortest-path search over these costs fixes the boundary states, and the segments are then
repaired in parallel. The edits match those of a single search over the whole conversation, but no
task has to hold all of its turns in memory.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_position,
    arrow_udf,
    asc,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_count,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_add,
    try_sum,
    unhex,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema

from gatecast.llm.columns import WHITE_SPACE, bind_once, null_to_empty
from gatecast.llm.turn_edits import (
    BLANK,
    DUPLICATE,
    SOUND,
    START,
    TRUNCATED,
    EditCosts,
    SegmentTransition,
    EditSolver,
)
from gatecast.operators.frames import with_columns_no_pushdown
from gatecast.operators.joins import join_null_safe
from gatecast.operators.ranks import with_row_numbers
from gatecast.storage.shared import Materializer, materialize, scratch, workspace

REPAIR_METRICS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_TURN_SORT_COLUMNS = ("turn", "role", "text")
_SEGMENT_KEY_COLUMNS = ["conv_id", "segment"]
_VALID_ROLE_PAIRS = ("su", "ua", "au")
_EDIT_CACHE_SIZE = 4096
_ROWS_PER_BATCH = 4096


@dataclass(frozen=True)
class SegmentLimits:
    """Maximum ``rows`` and ``text_bytes`` per segment. A single row may exceed ``text_bytes``."""

    rows: int = 512
    text_bytes: int = 8 << 20


def repair(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    limits: SegmentLimits = SegmentLimits(),
) -> DataFrame:
    """Repair conversations and return one row per ``segment``, numbered 0 to ``n_segments - 1``.

    Each turn is counted under its first matching fault: ``blank`` (only ASCII whitespace),
    ``duplicate`` (the same role and text occur earlier in the conversation, as with a repeated row)
    or ``truncated`` (does not end in ``.``, ``!`` or ``?``). Blank and duplicate turns are always
    deleted. ``gaps`` counts missing turn numbers, and ``illegal`` counts adjacent turns with an
    invalid role sequence. ``cost`` and ``audit`` describe the edits as defined in ``turn_edits``,
    and ``turns`` holds the repaired turns. To combine the segments of a conversation, sum the
    counts and concatenate the audits and turns in order.
    """
    string_columns = (null_to_empty(name).alias(name) for name in ("role", "text"))
    normalized_df = turns.select("conv_id", col("turn").cast("long"), *string_columns)
    edits = _make_edit_solver(costs)("initials", "faults", "entry", "exit")
    segments = with_columns_no_pushdown(
        _build_segments(normalized_df, costs, limits), {"edits": edits}
    )

    def build_repaired_turn(source_index: Column, role: Column) -> Column:
        row = get("rows", source_index)
        role = coalesce(role, row.role).alias("role")
        return struct(
            row.turn.alias("turn"), role, null_to_empty(row.text).alias("text")
        )

    def get_previous_row(position: Column) -> Column:
        return coalesce(get("rows", position - 1), "previous")

    def count_missing_turns(row: Column, position: Column) -> Column:
        return greatest(
            row.turn.cast("decimal(20)") - get_previous_row(position).turn - 1, lit(0)
        )

    def is_invalid_role_pair(row: Column, position: Column) -> Column:
        role_pair = concat(
            _role_initial(get_previous_row(position)), _role_initial(row)
        )
        return get_previous_row(position).isNotNull() & ~role_pair.isin(
            *_VALID_ROLE_PAIRS
        )

    gaps = transform("rows", count_missing_turns).try_cast("array<long>")
    fault_codes = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
    return segments.select(
        *_SEGMENT_KEY_COLUMNS,
        "n_segments",
        aggregate(gaps, lit(0).cast("long"), lambda acc, x: try_add(acc, x)).alias(
            "gaps"
        ),
        *(
            regexp_count("faults", lit(code)).cast("long").alias(name)
            for name, code in fault_codes.items()
        ),
        size(F.filter("rows", is_invalid_role_pair)).cast("long").alias("illegal"),
        "edits.cost",
        "edits.audit",
        zip_with("edits.sources", "edits.roles", build_repaired_turn).alias("turns"),
    )


def explode_repaired_turns(segments: DataFrame) -> DataFrame:
    """Explode the output of ``repair`` into one row per turn.

    ``segment`` and ``position`` define the order. ``turn`` is the original turn number, or null
    for an inserted turn.
    """
    exploded_df = segments.select(
        *_SEGMENT_KEY_COLUMNS, posexplode("turns").alias("position", "row")
    )
    return exploded_df.select(*_SEGMENT_KEY_COLUMNS, "position", "row.*")


def count_faults(segments: DataFrame) -> DataFrame:
    """Sum the fault counts and edit cost in the output of ``repair`` per conversation."""
    return segments.groupBy("conv_id").agg(
        *(try_sum(name).alias(name) for name in REPAIR_METRICS)
    )


def _build_segments(
    turns: DataFrame, costs: EditCosts, limits: SegmentLimits
) -> DataFrame:
    """Return each segment's ``rows``, ``previous`` row, and ``entry`` and ``exit`` states."""
    n_bytes = octet_length("text").cast("long") + octet_length("role")
    conv_sizes = turns.groupBy("conv_id").agg(
        ((count("*") > limits.rows) | (F.sum(n_bytes) > limits.text_bytes)).alias(
            "is_long"
        ),
        least(floor(limits.text_bytes / (F.max(n_bytes) + 1)), lit(limits.rows)).alias(
            "step"
        ),
    )
    long_convs = materialize(conv_sizes.where("is_long").drop("is_long"))
    if long_convs.isEmpty():
        return _build_single_segments(turns)
    with scratch(turns.sparkSession) as materializer:
        with workspace(turns.sparkSession):
            segments = materializer(
                _collect_segment_rows(
                    _split_into_segments(
                        join_null_safe(turns, long_convs, ["conv_id"])
                    ),
                    _SEGMENT_KEY_COLUMNS,
                )
            )
        last_row = element_at("rows", -1).withField("text", lit("")).alias("previous")
        previous_rows = segments.select(
            "conv_id", (col("segment") + 1).alias("segment"), last_row
        )
        resolved_df = join_null_safe(
            segments,
            _resolve_segment_states(segments, costs, materializer),
            _SEGMENT_KEY_COLUMNS,
        )
        resolved_df = materialize(
            join_null_safe(resolved_df, previous_rows, _SEGMENT_KEY_COLUMNS, "left")
        )
    return _build_single_segments(
        join_null_safe(turns, long_convs, ["conv_id"], "left_anti")
    ).unionByName(resolved_df)


def _build_single_segments(turns: DataFrame) -> DataFrame:
    """Build one segment per conversation."""
    segments = _collect_segment_rows(
        turns.withColumn("repeats", lit(False)), ["conv_id"]
    )
    metadata_columns = {
        "segment": lit(0).cast("long"),
        "n_segments": lit(1).cast("long"),
        "entry": lit(START),
        "exit": lit(None).cast("int"),
        "previous": get("rows", -1),
    }
    return segments.withColumns(metadata_columns)


def _split_into_segments(turns: DataFrame) -> DataFrame:
    """Assign a ``segment`` per ``step`` rows; ``repeats`` flags duplicates of earlier segments' rows."""
    # Add a unique tiebreaker so that Spark can distribute even identical rows across tasks.
    turns = materialize(turns.withColumn("serial", monotonically_increasing_id()))
    sort_order = [asc(name) for name in (*_TURN_SORT_COLUMNS, "serial")]
    content_hash = concat(*(unhex(sha2(name, 256)) for name in ("role", "text")))
    numbered_df = with_row_numbers(turns, ["conv_id"], sort_order, "position")
    segment = expr("position div greatest(step, 1)").alias("segment")
    segmented_df = materialize(
        numbered_df.select(
            "conv_id", segment, *_TURN_SORT_COLUMNS, content_hash.alias("content")
        )
    )
    first_occurrences = materialize(
        segmented_df.groupBy("conv_id", "content").agg(F.min("segment").alias("first"))
    )
    joined_df = join_null_safe(segmented_df, first_occurrences, ["conv_id", "content"])
    return joined_df.withColumn("repeats", col("first") < col("segment"))


def _collect_segment_rows(turns: DataFrame, keys: list[str]) -> DataFrame:
    """Collect each segment's sorted ``rows``, with one character per row in ``initials`` and ``faults``."""
    sorted_rows = sort_array(
        collect_list(struct(*_TURN_SORT_COLUMNS, "repeats"))
    ).alias("rows")
    # Partial aggregation does not shrink the data for collect_list, so shuffling first is cheaper.
    segments = turns.repartition(*keys).groupBy(*keys).agg(sorted_rows)

    def encode_faults(contents: Column) -> Column:
        def classify_turn(row: Column, position: Column) -> Column:
            text = rtrim(row.text, lit(WHITE_SPACE))
            is_complete = text.endswith(".") | text.endswith("!") | text.endswith("?")
            is_duplicate = row.repeats | (
                array_position(contents, contents[position]) <= position
            )
            fault_code = when(text == "", BLANK).when(is_duplicate, DUPLICATE)
            return fault_code.when(is_complete, SOUND).otherwise(TRUNCATED)

        return array_join(transform("rows", classify_turn), "")

    contents = transform("rows", lambda row: struct(row.role, row.text))
    initials = array_join(transform("rows", _role_initial), "")
    return segments.withColumns(
        {"initials": initials, "faults": bind_once(contents, encode_faults)}
    )


def _role_initial(row: Column) -> Column:
    initial = substring(row.role, 1, 1)
    return when(initial.isin("s", "u", "a"), initial).otherwise("?")


def _resolve_segment_states(
    segments: DataFrame, costs: EditCosts, materializer: Materializer
) -> DataFrame:
    """Find each segment's optimal ``entry`` and ``exit`` states. The last segment's exit is null."""
    transition_type = pa.struct(
        [("entry", pa.int32()), ("exit", pa.int32()), ("cost", pa.int64())]
    )

    @arrow_udf("array<struct<entry: int, exit: int, cost: long>>")
    def compute_transitions(initials: pa.Array, faults: pa.Array) -> pa.Array:
        transitions = map(
            EditSolver(costs).crossings, initials.to_pylist(), faults.to_pylist()
        )
        return pa.array(transitions, pa.list_(transition_type))

    def iter_best_transitions(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        solver = EditSolver(costs)
        for conv_id, conv_rows in groupby(rows, itemgetter("conv_id")):
            transitions = (
                [SegmentTransition(**fields) for fields in row["ways"]]
                for row in conv_rows
            )
            for segment, transition in enumerate(solver.route(transitions)):
                yield {"conv_id": conv_id, "segment": segment, "ways": [transition]}

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_best_transitions(batches), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(rows), schema)

    transitions_df = materializer(
        segments.select(
            *_SEGMENT_KEY_COLUMNS,
            compute_transitions("initials", "faults").alias("ways"),
        )
    )
    schema = to_arrow_schema(transitions_df.schema)
    sorted_df = transitions_df.repartition("conv_id").sortWithinPartitions(
        *_SEGMENT_KEY_COLUMNS
    )
    segment_counts = materializer(
        transitions_df.groupBy("conv_id").agg(count("*").alias("n_segments"))
    )
    best_path_df = sorted_df.mapInArrow(solve_partition, transitions_df.schema)
    best_transition = col("ways")[0]
    exit_state = when(
        col("segment") + 1 < col("n_segments"), best_transition.exit
    ).alias("exit")
    joined_df = join_null_safe(best_path_df, segment_counts, ["conv_id"])
    return joined_df.select(
        *_SEGMENT_KEY_COLUMNS,
        "n_segments",
        best_transition.entry.alias("entry"),
        exit_state,
    )


def _make_edit_solver(costs: EditCosts):
    list_fields = {"sources": pa.list_(pa.int32()), "roles": pa.list_(pa.string())}
    result_type = pa.struct({"cost": pa.int64(), "audit": pa.string(), **list_fields})

    @arrow_udf("cost long, audit string, sources array<int>, roles array<string>")
    def solve_edits(
        initials: pa.Array,
        faults: pa.Array,
        entry_states: pa.Array,
        exit_states: pa.Array,
    ) -> pa.Array:
        # Memoize the solver, since most conversations share a few role and fault patterns.
        cached_repair = lru_cache(_EDIT_CACHE_SIZE)(EditSolver(costs).repair)
        arg_lists = (
            column.to_pylist()
            for column in (initials, faults, entry_states, exit_states)
        )
        return pa.array(map(cached_repair, *arg_lists), result_type)

    return solve_edits
