"""A line is removed if and only if an earlier line is within the maximum edit distance."""

import random
from collections import Counter

import pytest

from gatecast.llm.lines import _filter_shared_keys, remove_repeated_lines
from gatecast.storage.shared import materialize
from tests.llm import brute_force, made_up, skew


def apply_random_edit(rng: random.Random, line: str, alphabet: str) -> str:
    pos = rng.randint(0, len(line))
    return (
        line[:pos]
        + rng.choice(["", rng.choice(alphabet)])
        + line[pos + rng.randint(0, 1) :]
    )


def generate_near_duplicate_docs(
    rng: random.Random, lengths, alphabet: str
) -> list[str]:
    """Generate documents of near-duplicate lines derived by single-character edits."""
    lines = []
    for length in lengths:
        variants = ["".join(rng.choices(alphabet, k=length))]
        for _ in range(5):
            variants.append(apply_random_edit(rng, rng.choice(variants), alphabet))
        lines += variants
    rng.shuffle(lines)
    return ["\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)]


def assert_matches_brute_force(
    spark, texts, max_edits: int, **min_lengths: int
) -> None:
    deduped_df = remove_repeated_lines(
        made_up.make_enumerated_texts_df(spark, texts), max_edits, **min_lengths
    )
    actual = deduped_df.orderBy("doc_id").collect()
    expected = brute_force.remove_duplicate_lines(texts, max_edits, **min_lengths)
    assert [row.text for row in actual] == expected
    for row, text in zip(actual, texts, strict=True):
        assert row.n_lines == (text or "").count("\n") + 1
        assert (
            row.text == ""
            or row.n_lines - row.n_removed_lines == row.text.count("\n") + 1
        )


def test_removes_single_edit_duplicates_at_any_position_and_line_length(spark):
    rng = random.Random(1)
    lengths = [*range(1, 140), 255, 256, 257, 1023, 1024, 5000]
    texts = [
        *generate_near_duplicate_docs(rng, lengths, "ab é🙂"),
        *generate_near_duplicate_docs(rng, range(1, 40), "aaaab"),
    ]
    assert_matches_brute_force(spark, [*made_up.EDGE_CASE_TEXTS, *texts], 1)


@pytest.mark.parametrize("max_edits", [0, 2])
def test_matches_brute_force_at_other_edit_distances(spark, max_edits):
    texts = generate_near_duplicate_docs(random.Random(2), [*range(1, 16)] * 3, "abc")
    assert_matches_brute_force(spark, texts, max_edits, min_chars=4)


def test_short_lines_require_exact_match_or_are_skipped(spark):
    texts = generate_near_duplicate_docs(random.Random(3), [*range(1, 16)] * 3, "abc ")
    assert_matches_brute_force(spark, texts, 1, min_chars=3, min_near_chars=8)


def test_handles_ten_million_character_lines_with_duplicate_rows(spark):
    line = random.Random(4).randbytes(5_000_000).hex()
    rows = [(1, line), (1, line), (2, f"{line[:7_000_001]}é{line[7_000_001:]}")]
    result_df = remove_repeated_lines(made_up.make_texts_df(spark, rows)).select(
        "doc_id", "n_removed_lines"
    )
    assert sorted(result_df.collect()) == [(1, 0), (1, 0), (2, 1)]


def test_hot_key_is_distributed_across_tasks(spark):
    lines_df = (
        skew.session(spark)
        .range(60_000, numPartitions=12)
        .selectExpr("id place", "7L key")
    )
    shared_keys_df = _filter_shared_keys(materialize(lines_df), materialize)
    assert (
        skew.max_task_share(shared_keys_df) < 1 / 4 and shared_keys_df.count() == 60_000
    )


def test_handles_frequent_duplicates_near_duplicates_and_long_lines(spark):
    long_line = made_up.generate_prose(1, 20_000).replace("\n", " ")
    texts = [
        f"All rights reserved.\nPage {chr(0x4E00 + i)} of the site" for i in range(300)
    ]
    texts += [
        long_line,
        long_line[:70_000] + long_line[70_001:],
        long_line + "xy",
        "ab" * 2000,
        "ba" * 2000,
    ]
    assert_matches_brute_force(spark, texts, 1)


def test_duplicate_rows_count_as_one_document_and_null_id_sorts_first(spark):
    rows = [
        (1, "first line\nsecond one"),
        (1, "first line\nsecond one"),
        (None, "second ones"),
    ]
    extra_columns = ["line", "place", "tie", "key", "numbers"]
    docs_df = made_up.with_extra_columns(
        made_up.make_texts_df(spark, rows), [*extra_columns, "n_lines"]
    )
    actual = remove_repeated_lines(docs_df).collect()
    expected = {(1, "first line", 2): 2, (None, "second ones", 1): 1}
    assert Counter((row.doc_id, row.text, row.n_lines) for row in actual) == expected
    assert made_up.extra_columns_unchanged(actual, extra_columns)


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_repeated_lines(made_up.make_enumerated_texts_df(spark, [])).collect()
        == []
    )
