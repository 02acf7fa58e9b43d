"""Golay-code keys find every near-duplicate pair, and components match an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import arrays_overlap, col, count_if

from gatecast.llm import golay
from gatecast.llm.components import _large_star, connected_components
from gatecast.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    find_near_duplicate_edges,
    with_components,
)
from gatecast.operators.frames import create_local_df
from gatecast.storage.shared import materialize
from tests.llm import brute_force, made_up, skew


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def flip_bits(value: int, bits) -> int:
    return to_signed_int64(value ^ sum(1 << bit for bit in bits))


def indices(segment: int) -> set[int]:
    flips = golay.index_flips()[golay.compute_syndrome(segment)]
    return {segment >> golay.CHECK_BITS ^ flip for flip in flips}


def test_segments_within_two_bits_share_a_codeword_index():
    rng = random.Random(1)
    for segment in (rng.getrandbits(23) for _ in range(200)):
        codeword_indices = indices(segment)
        assert len(codeword_indices) in (1, 6)
        for bits in (*combinations(range(23), 1), *combinations(range(23), 2)):
            assert codeword_indices & indices(flip_bits(segment, bits))


def test_probes_cover_every_four_bit_error_pattern():
    probes = golay.build_probes(4)
    segment_mask = (1 << golay.SEGMENT_BITS) - 1

    def tolerates_errors(probe: golay.Probe, error_mask: int) -> bool:
        segment_errors = (
            0 if probe.fuzzy is None else error_mask >> probe.fuzzy & segment_mask
        )
        return not error_mask & probe.mask and segment_errors.bit_count() <= 2

    for error_mask in map(sum, combinations([1 << bit for bit in range(64)], 4)):
        assert any(tolerates_errors(probe, error_mask) for probe in probes)


@pytest.mark.parametrize("distance", [0, 3, 4, 7])
def test_similar_fingerprints_share_a_key_and_unrelated_ones_rarely_collide(
    spark, distance
):
    rng = random.Random(distance)
    fingerprints = [to_signed_int64(rng.getrandbits(64)) for _ in range(2000)]
    rows = [
        (
            value,
            flip_bits(value, rng.sample(range(64), distance)),
            to_signed_int64(rng.getrandbits(64)),
        )
        for value in fingerprints
    ]
    fingerprints_df = create_local_df(
        spark, rows, "own long, close long, other long"
    ).repartition(2)
    base_keys, similar_keys, unrelated_keys = (
        golay.search_keys(col(name), distance) for name in fingerprints_df.columns
    )
    match_counts = fingerprints_df.agg(
        *(
            count_if(arrays_overlap(base_keys, keys))
            for keys in (similar_keys, unrelated_keys)
        )
    ).first()
    assert match_counts[0] == len(rows) and match_counts[1] <= 5


def test_connected_components_of_chain_star_and_isolated_pairs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(-100, 100), 60)
    edges = [*zip(chain, chain[1:]), *((900, leaf) for leaf in range(300, 400))]
    edges += [(500, 501), (501, 500), (500, 501), (600, 600)]
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        create_local_df(spark, edges, "a long, b long")
    )
    assert dict(components_df.collect()) == {
        node: root for node, root in expected.items() if node != root
    }


def test_large_component_edges_are_distributed_across_tasks(spark):
    star_df = (
        skew.session(spark)
        .range(2, 60_000, numPartitions=12)
        .selectExpr("id node", "1L other")
    )
    rewired_df = _large_star(
        materialize(star_df.union(star_df.limit(1).selectExpr("1L", "0L"))), materialize
    )
    assert skew.max_task_share(rewired_df) < 1 / 4
    assert rewired_df.groupBy("other").count().collect() == [(0, 59_999)]


def test_key_length_grows_with_corpus_size():
    block_counts = [
        golay.choose_exact_block_count(10**exponent, 4) for exponent in (3, 7, 9, 11)
    ]
    assert (
        block_counts == sorted(block_counts) and block_counts[1] == 2 < block_counts[2]
    )


def test_tiling_hot_buckets_preserves_connectivity(spark):
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    fingerprints = {
        flip_bits(centre, rng.sample(range(64), rng.randint(2, 8))) for _ in range(400)
    }
    fingerprints_df = create_local_df(
        spark, ([value] for value in fingerprints), "fingerprint long"
    )
    edges = find_near_duplicate_edges(
        fingerprints_df, SimHashConfig(tile_rows=8)
    ).collect()
    expected = brute_force.simhash_components(
        {value: value for value in fingerprints}, 4
    )
    assert brute_force.components(fingerprints, edges) == expected
    assert 20 < len(set(expected.values())) < len(fingerprints) - 20


@pytest.fixture(scope="module")
def values() -> list[str | None]:
    rng = random.Random(4)
    original_words = brute_force.words(made_up.generate_prose(1, 1500))
    edit_positions = (
        {rng.randrange(1500) for _ in range(count)} for count in range(1, 25)
    )
    near_duplicates = [
        " ".join(w + "x" * (i in positions) for i, w in enumerate(original_words))
        for positions in edit_positions
    ]
    other_texts = [
        made_up.generate_prose(2, 30_000),
        "TWO words",
        "NAÏVE",
        "naïve",
        *["a copy of this"] * 40,
    ]
    return [*made_up.EDGE_CASE_TEXTS, *near_duplicates, *other_texts]


def test_fingerprints_and_components_match_brute_force(spark, values):
    extra_columns = ["tie", "first", "root", "key"]
    docs_df = made_up.with_extra_columns(
        made_up.make_enumerated_texts_df(spark, values), [*extra_columns, "fingerprint"]
    )
    actual = with_components(docs_df).collect()
    fingerprints = {i: brute_force.simhash(text) for i, text in enumerate(values)}
    assert {row.doc_id: row.fingerprint % 2**64 for row in actual} == fingerprints
    components = brute_force.simhash_components(fingerprints, 4)
    assert {row.doc_id: row.component_id for row in actual} == components
    assert made_up.extra_columns_unchanged(actual, extra_columns)


def test_keeps_one_row_per_component_with_duplicate_rows_and_ids(spark, values):
    first, second, third = (made_up.generate_prose(seed, 60) for seed in (11, 12, 13))
    edge_case_rows = [
        (500, first),
        (500, first),
        (500, second),
        (None, third),
        (501, third),
    ]
    docs_df = made_up.make_texts_df(spark, [*enumerate(values), *edge_case_rows])
    deduped_rows = drop_near_duplicates(docs_df).collect()
    fingerprints = {i: brute_force.simhash(text) for i, text in enumerate(values)}
    representatives = [
        (i, values[i])
        for i in set(brute_force.simhash_components(fingerprints, 4).values())
    ]
    assert Counter(map(tuple, deduped_rows)) == Counter(
        [*representatives, *edge_case_rows[1:4]]
    )


def test_empty_input_returns_no_components(spark):
    assert with_components(made_up.make_enumerated_texts_df(spark, [])).collect() == []
