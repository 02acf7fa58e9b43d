"""Source targets are allocated by water-filling and met by sampling whole documents."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from gatecast.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    mix_sources,
    allocate_source_targets,
    with_copy_counts,
)
from gatecast.operators.frames import create_local_df
from tests.llm import brute_force, made_up

WEIGHTS = {"hot": 1.0, "small": 5.0, "medium": 2.0, None: 0.5, "": 0.1, "wordless": 3.0}
DOC_SIZE_SCHEMA = "doc_id long, source string, n long"


@pytest.fixture(scope="module")
def sized(spark):
    rng = random.Random(1)
    sources = (
        ["hot"] * 900 + ["medium"] * 300 + ["small"] * 20 + [None] * 90 + [""] * 200
    )
    rows = [
        (i, source, rng.randint(0, 60))
        for i, source in enumerate([*sources, "unlisted"])
    ]
    rows += [(5000, "wordless", 0), (5001, "wordless", None)]
    return create_local_df(spark, rows, DOC_SIZE_SCHEMA)


@pytest.mark.parametrize("budget", [0.3, 1.5, 1.95, 3.0])
def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark, budget):
    sizes = {f"s{i}": 3**i for i in range(7)} | {"empty": 0}
    weights = {source: float(1 + i % 3) for i, source in enumerate(sizes)}
    rows = [(source, sizes[source], weights[source]) for source in sizes]
    sources_df = create_local_df(
        spark, rows, "source string, source_size long, weight double"
    )
    actual = {
        row.source: row.target
        for row in allocate_source_targets(sources_df, budget, 2).collect()
    }
    assert actual == pytest.approx(
        brute_force.compute_mixture_targets(sizes, weights, budget, 2)
    )


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sorted_sources = ["", "B", "a", "a10", "a2", "é", "￿", "🙂", None]
    docs_df = made_up.make_documents_df(
        spark, [(i, "x", source) for i, source in enumerate(sorted_sources * 2)]
    )
    assert dict(assign_cyclic_weights(docs_df, (5, 2, 1)).collect()) == dict(
        zip(sorted_sources, [5, 2, 1] * 3)
    )


def test_sampled_sizes_are_within_half_a_document_of_targets(sized):
    rows = with_copy_counts(
        sized, WEIGHTS, MixConfig(bucket_rows=16), col("n")
    ).collect()
    assert len(rows) == sized.count()
    sizes = Counter()
    sampled_sizes = Counter()
    copy_counts = defaultdict(set)
    for row in rows:
        sizes[row.source] += row.n or 0
        sampled_sizes[row.source] += (row.n or 0) * row.copies
        copy_counts[row.source].add(row.copies)
    targets = brute_force.compute_mixture_targets(
        sizes, defaultdict(float, WEIGHTS), 1.5, 2
    )
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
    assert all(abs(sampled_sizes[source] - targets[source]) <= 30 for source in sizes)
    assert (copy_counts["small"], copy_counts["hot"], copy_counts[""]) == (
        {2},
        {1, 2},
        {0, 1},
    )
    assert copy_counts["unlisted"] == copy_counts["wordless"] == {0}


def test_sample_depends_on_seed_and_not_on_partitioning(sized):
    def sample_copy_counts(docs_df, seed: int) -> dict[int, int]:
        mixed_df = with_copy_counts(
            docs_df, WEIGHTS, MixConfig(seed=seed, bucket_rows=16), col("n")
        )
        return dict(mixed_df.select("doc_id", "copies").collect())

    assert (
        sample_copy_counts(sized.coalesce(1), 1)
        == sample_copy_counts(sized.repartition(7), 1)
        != sample_copy_counts(sized, 2)
    )


def test_mix_upsamples_edge_case_rows_unchanged(spark):
    rows = [(i, text, "ab"[i % 2]) for i, text in enumerate(made_up.EDGE_CASE_TEXTS)]
    rows += [
        rows[5],
        (None, "no id", None),
        (99, made_up.generate_prose(1, 20_000), "a"),
    ]
    extra_columns = ["copies", "target", "size", "key", "draw", "weight"]
    docs_df = made_up.with_extra_columns(
        made_up.make_documents_df(spark, rows), extra_columns
    )
    mixed_df = mix_sources(docs_df, {"a": 1, "b": 1, None: 1}, MixConfig(budget=2))
    assert mixed_df.columns == docs_df.columns
    assert Counter(mixed_df.collect()) == Counter(docs_df.collect() * 2)


def test_empty_input_returns_empty_mix(spark):
    docs_df = made_up.make_documents_df(spark, [])
    assert (
        mix_sources(docs_df, assign_cyclic_weights(docs_df, (5, 2, 1))).collect() == []
    )
