"""A byte is removed if and only if it is covered by a duplicate of an earlier window."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gatecast.llm.minimizers import find_minimizer_segments
from gatecast.llm.passages import _find_candidate_segments, remove_repeated_passages
from gatecast.llm.suffix_array import build_suffix_array
from gatecast.storage.shared import materialize
from tests.llm import brute_force, made_up


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.integers(1, 3), max_size=80)
    | st.lists(st.integers(1, 2**22), max_size=20)
)
def test_difference_cover_sorts_all_suffixes(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int64)).tolist() == expected


@pytest.mark.parametrize("width", [1, 4, 12])
def test_segments_cover_every_window_and_equal_windows_share_an_anchor(width):
    data = bytes(random.Random(width).choices(b"aab", k=70_000))
    anchors, previous_end = {}, 0
    for start, end, anchor in zip(
        *find_minimizer_segments(data, 12, width), strict=True
    ):
        windows = [data[pos : pos + 12] for pos in range(start, end)]
        assert start == previous_end and len(set(windows)) == len(windows)
        assert all(anchors.setdefault(window, anchor) == anchor for window in windows)
        previous_end = end
    assert previous_end == len(data) - 11


def assert_matches_brute_force(spark, texts, length: int, shard_rows: int) -> None:
    deduped_df = remove_repeated_passages(
        made_up.make_enumerated_texts_df(spark, texts), length, shard_rows
    )
    actual = deduped_df.orderBy("doc_id").collect()
    expected = brute_force.find_duplicate_spans(texts, length)
    assert [list(map(tuple, row.removed)) for row in actual] == expected
    assert [row.kept for row in actual] == list(
        map(brute_force.without_runs, texts, expected)
    )


def test_removes_shared_passages_copies_and_runs_in_long_and_edge_case_texts(spark):
    long_text = made_up.generate_prose(1, 30_000)
    passage = made_up.generate_prose(2, 60)
    overlapping_texts = [
        made_up.generate_prose(i, 20)
        + passage[i % 50 :]
        + made_up.generate_prose(-i, 9)
        for i in range(3, 99)
    ]
    ascii_text = made_up.generate_prose(100, 40).encode("ascii", "ignore").decode()
    boundary_texts = [
        ascii_text,
        ascii_text[:99],
        ascii_text[1:101],
        "!" + ascii_text[:60],
        ascii_text[60:150] + "!",
    ]
    periodic_texts = [
        "a" * 5000,
        "a" * 100,
        "ab" * 300,
        "é" * 200,
        "è" + "é" * 50,
        "🙂" * 26,
    ]
    texts = [
        *made_up.EDGE_CASE_TEXTS,
        long_text,
        *overlapping_texts,
        *boundary_texts,
        *periodic_texts,
        long_text[60_000:70_000],
        long_text,
    ]
    assert_matches_brute_force(spark, texts, 100, shard_rows=64)


def test_hot_anchors_are_sharded_without_missing_duplicates(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("aab", k=rng.randint(0, 120))) for _ in range(80)]
    assert_matches_brute_force(spark, texts, 15, shard_rows=8)


def test_duplicate_rows_count_as_one_document_and_null_id_sorts_first(spark):
    rows = [(1, "0123456789abcde"), (1, "0123456789abcde"), (None, "_56789abcde")]
    extra_columns = ["start", "bytes", "tie", "anchor", "spans"]
    docs_df = made_up.with_extra_columns(
        made_up.make_texts_df(spark, rows), [*extra_columns, "kept"]
    )
    actual = remove_repeated_passages(docs_df, 10).collect()
    expected = {(1, b"01234"): 2, (None, b"_56789abcde"): 1}
    assert Counter((row.doc_id, bytes(row.kept)) for row in actual) == expected
    assert made_up.extra_columns_unchanged(actual, extra_columns)


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_repeated_passages(made_up.make_enumerated_texts_df(spark, [])).collect()
        == []
    )


def test_periodic_text_yields_one_range_instead_of_a_segment_per_byte(spark):
    docs_df = made_up.make_enumerated_texts_df(
        spark, ["a" * 1_000_000, "abc" * 100_000]
    )
    actual = (
        _find_candidate_segments(docs_df, 100, 33, materialize)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.bounds for row in actual] == [[0, 999_901], [0, 299_901]]
