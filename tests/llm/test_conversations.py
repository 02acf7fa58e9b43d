"""Test that conversation repair is optimal for any segmentation. All chat turns are synthetic."""

import random
import re
from collections import defaultdict
from dataclasses import astuple
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gatecast.llm.conversations import (
    REPAIR_METRICS,
    SegmentLimits,
    count_faults,
    repair,
    explode_repaired_turns,
)
from gatecast.llm.turn_edits import EditCosts, EditSolver
from gatecast.operators.frames import create_local_df
from tests.llm import brute_force, made_up

COSTS = st.builds(
    EditCosts,
    st.integers(0, 4),
    st.integers(0, 4),
    st.integers(1, 5),
    st.integers(0, 3),
)
CONVERSATION_SHAPES = st.lists(
    st.tuples(st.sampled_from("uuaas?"), st.sampled_from("----bdt")), max_size=14
)


def table(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return create_local_df(spark, rows, schema).repartition(3)


def letters(shape: list[tuple[str, str]]) -> tuple[str, str]:
    return "".join(role_code for role_code, _ in shape), "".join(
        fault for _, fault in shape
    )


def aggregate_segment_reports(segments_df) -> dict:
    segments_by_conv = defaultdict(list)
    for row in segments_df.orderBy("segment").collect():
        segments_by_conv[row.conv_id].append(row)
    assert all(
        row.n_segments == len(segments)
        for segments in segments_by_conv.values()
        for row in segments
    )
    return {
        conv_id: (
            *(sum(row[metric] for row in segments) for metric in REPAIR_METRICS),
            "".join(row.audit for row in segments),
            tuple((turn.role, turn.text) for row in segments for turn in row.turns),
        )
        for conv_id, segments in segments_by_conv.items()
    }


def expected_reports(rows, costs: EditCosts) -> dict:
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append((turn, role or "", text or ""))
    return {
        i: brute_force.conversation_report(turns, astuple(costs))
        for i, turns in turns_by_conv.items()
    }


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(2, 1, 1, 0), EditCosts(3, 4, 1, 0)]
)
def test_repair_finds_min_cost_edit_sequence(costs):
    cost_by_edit = {"K": 0, "R": costs.rerole, "D": costs.delete, "I": costs.insert}
    insertions = [("", ""), ("I", "u"), ("I", "a"), ("II", "ua")]
    for role_codes in (
        codes for size in range(4) for codes in product("sua", repeat=size)
    ):
        edits = (
            [("K", role_code), ("R", "u"), ("R", "a"), ("D", "")]
            for role_code in role_codes
        )
        candidates = map(
            letters,
            product(
                insertions,
                *(
                    options
                    for turn_edits in edits
                    for options in (turn_edits, insertions)
                ),
            ),
        )
        valid_audits = (
            audit for audit, result in candidates if re.fullmatch("(s?(ua)+)?", result)
        )
        expected = min(
            (sum(map(cost_by_edit.get, audit)), audit) for audit in valid_audits
        )
        assert (
            EditSolver(costs).repair("".join(role_codes), "-" * len(role_codes))[:2]
            == expected
        )


@settings(deadline=None, max_examples=400)
@given(CONVERSATION_SHAPES, COSTS | st.just(EditCosts()), st.integers(1, 5))
def test_full_and_segmented_repairs_match_brute_force(shape, costs, segment_size):
    solver, (role_codes, faults) = EditSolver(costs), letters(shape)
    rows = [(role_code, str(position)) for position, role_code in enumerate(role_codes)]
    cost, audit, turns = brute_force.find_min_cost_repair(rows, faults, astuple(costs))
    full_repair = solver.repair(role_codes, faults)
    assert full_repair[:2] == (cost, audit)
    assert full_repair.sources == [int(text) if text else None for _, text in turns]

    segments = [
        letters(shape[start : start + segment_size])
        for start in range(0, len(shape), segment_size)
    ]
    path = list(solver.route(solver.crossings(*segment) for segment in segments))
    exit_states = [transition.exit for transition in path[:-1]] + [None]
    results = [
        solver.repair(*segment, transition.entry, exit_state)
        for segment, transition, exit_state in zip(segments, path, exit_states)
    ]
    assert (
        sum(result.cost for result in results),
        "".join(result.audit for result in results),
    ) == full_repair[:2]


def test_search_emits_edits_and_prunes_trellis_as_survivor_paths_merge():
    trellis, emitted_edits = EditSolver().search(
        "s" + "uaua?uua" * 5000, "-" + "----b--t" * 5000
    )
    assert trellis.nodes < 40 and len(emitted_edits) > 40_000 - 40


def test_retains_tied_paths_until_last_turn():
    for n_turns, prefix in ((20_000, ""), (20_001, "D")):
        assert (
            EditSolver().repair("u" * n_turns, "-" * n_turns).audit
            == prefix + "KR" * 10_000
        )


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (0, "system", "Be brief."),
        (1, "user", "Hello?"),
        (1, "user", "Hello?"),
        (2, "user", "Hello there. "),
        (5, "user", " \n"),
        (6, "user", "And now?"),
        (7, "assistant", "Now this!"),
        (8, "user", "But what"),
    ]
    segments_df = repair(table(spark, [(7, *row) for row in rows]))
    assert count_faults(segments_df).collect() == [(7, 2, 1, 1, 1, 4, 7)]
    assert segments_df.first().audit == "KKDRDKKD"
    actual_df = (
        explode_repaired_turns(segments_df)
        .orderBy("segment", "position")
        .select("turn", "role", "text")
    )
    assert actual_df.collect() == [
        *rows[:2],
        (2, "assistant", "Hello there. "),
        *rows[5:7],
    ]


@pytest.mark.parametrize(
    ("costs", "size"),
    [
        (EditCosts(), SegmentLimits()),
        (EditCosts(), SegmentLimits(rows=7, text_bytes=50_000)),
        (EditCosts(3, 3, 1, 1), SegmentLimits(rows=1)),
    ],
)
def test_edge_case_rows_and_skewed_conversation_match_brute_force(spark, costs, size):
    rng = random.Random(1)
    roles = [*["user", "assistant"] * 4, "system", "agent", "tool", "", None, "🙂"]
    texts = [
        *made_up.EDGE_CASE_TEXTS,
        *(f"Turn {i}{suffix}" for i in range(30) for suffix in (".", "?\n", "")),
    ]
    conv_ids = [*[0] * 20, *range(1, 40), None]
    turn_numbers = [None, *range(-2, 90)]
    rows = [
        tuple(map(rng.choice, (conv_ids, turn_numbers, roles, texts)))
        for _ in range(600)
    ]
    rows += [*rows[:30], *[(50, 1, "user", "Again.")] * 40]
    rows += [(51, i, roles[i], made_up.generate_prose(i, 20_000)) for i in range(3)]
    extra_columns = ["segment", "rows", "faults", "step", "position", "cost"]
    segments_df = repair(
        made_up.with_extra_columns(table(spark, rows), extra_columns), costs, size
    )
    assert aggregate_segment_reports(segments_df) == expected_reports(rows, costs)


def test_empty_input_returns_no_segments(spark):
    assert repair(table(spark, [])).collect() == []
