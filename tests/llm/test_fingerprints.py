"""Test bottom-k sketches: exact on short texts, approximate on long ones, lossless to merge."""

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from gatecast.llm.fingerprints import BottomKSketcher, sketch_to_hex
from gatecast.operators.frames import create_local_df
from tests.llm import brute_force, made_up

BOTTOM_K = BottomKSketcher()
LONG_TEXT_WORDS = brute_force.words(made_up.generate_prose(1, 20_000))


def reference_sketch(*texts: str | None, k: int = 128) -> list[int]:
    shingles = {shingle for text in texts for shingle in brute_force.shingles(text, 5)}
    digests = (xxhash.xxh64_digest(shingle.encode(), 42) for shingle in shingles)
    return sorted(int.from_bytes(digest, signed=True) for digest in digests)[:k]


def estimate_similarities(spark, pairs: list[tuple[str | None, str | None]]) -> list:
    sketches_df = create_local_df(spark, pairs, "a string, b string").select(
        *(BOTTOM_K.sketch(column).alias(column) for column in "ab")
    )
    a, b = col("a"), col("b")
    metrics = (
        BOTTOM_K.resemblance(a, b),
        BOTTOM_K.containment(a, b),
        BOTTOM_K.distinct_count(a),
    )
    return [tuple(row) for row in sketches_df.select(*metrics).collect()]


def exact_similarity(a: str | None, b: str | None) -> tuple[float, float, int]:
    a, b = (set(brute_force.shingles(text, 5)) for text in (a, b))
    return (
        len(a & b) / len(a | b) if a | b else 1,
        len(a & b) / len(a) if a else 1,
        len(a),
    )


def test_sketch_contains_smallest_hashes_of_full_text(spark):
    rows = [
        *enumerate([*made_up.EDGE_CASE_TEXTS, " ".join(LONG_TEXT_WORDS)]),
        (4, "one"),
        (None, "no id"),
    ]
    docs_df = made_up.with_extra_columns(
        made_up.make_texts_df(spark, rows), ["sketch", "hash"]
    )
    actual = (
        BOTTOM_K.with_sketch(docs_df)
        .withColumn("hex", sketch_to_hex(col("sketch")))
        .collect()
    )
    assert len(actual) == len(rows)
    assert made_up.extra_columns_unchanged(actual, ["hash"])
    for row in actual:
        assert row.sketch == reference_sketch(row.text)
        assert row.hex == "".join(f"{value % 2**64:016x}" for value in row.sketch)


def test_similarity_is_exact_for_short_and_empty_texts(spark):
    first = " ".join(LONG_TEXT_WORDS[:60])
    second = " ".join(LONG_TEXT_WORDS[30:110])
    pairs = [(first, second), (second, first), (first, first)]
    pairs += [(None, ""), ("", first), (first, " ")]
    assert estimate_similarities(spark, pairs) == [
        pytest.approx(exact_similarity(*pair)) for pair in pairs
    ]


def test_long_text_estimates_are_within_three_standard_errors(spark):
    spans = [(0, 8000), (500, 8500), (4000, 12_000), (0, 16_000), (12_000, 20_000)]
    pairs = [
        (" ".join(LONG_TEXT_WORDS[:8000]), " ".join(LONG_TEXT_WORDS[start:end]))
        for start, end in spans
    ]
    for pair, (jaccard, containment, distinct_count) in zip(
        pairs, estimate_similarities(spark, pairs), strict=True
    ):
        expected = exact_similarity(*pair)
        assert jaccard == pytest.approx(expected[0], abs=1.5 / 128**0.5)
        assert containment == pytest.approx(expected[1], abs=1.5 / 64**0.5)
        assert distinct_count == pytest.approx(expected[2], rel=3 / 126**0.5)


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    chunks = [
        " ".join(LONG_TEXT_WORDS[start : start + 1004]) for start in (0, 1000, 2000)
    ]
    merged = BOTTOM_K.merge(*(BOTTOM_K.sketch(lit(chunk)) for chunk in chunks))
    assert spark.range(1).select(merged).first()[0] == reference_sketch(
        " ".join(LONG_TEXT_WORDS[:3004])
    )


def test_merges_groups_of_any_size(spark):
    texts_by_source = {
        "hot": [made_up.generate_prose(i, 30) for i in range(200)],
        None: ["a b"] * 3,
        "bare": [None],
    }
    rows = [
        (i, text, source)
        for source in texts_by_source
        for i, text in enumerate(texts_by_source[source])
    ]
    sketcher = BottomKSketcher(k=16)
    merged_df = sketcher.merge_groups(
        sketcher.with_sketch(made_up.make_documents_df(spark, rows)), ["source"]
    )
    expected = {
        source: reference_sketch(*texts, k=16)
        for source, texts in texts_by_source.items()
    }
    assert dict(merged_df.collect()) == expected


def test_empty_input_returns_no_sketches(spark):
    sketches_df = BOTTOM_K.with_sketch(made_up.make_documents_df(spark, []))
    assert BOTTOM_K.merge_groups(sketches_df, ["source"]).collect() == []
