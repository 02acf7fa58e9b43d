"""Each pipeline stage processes the previous stage's output and handles edge-case rows."""

from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from gatecast.llm import queries
from gatecast.storage.shared import CHECKPOINT_DIR_KEY, materialize
from tests.llm import brute_force, made_up
from tests.llm.test_packing import fills, ids_of
from tests.stops import stop_before_commit

STAGES = dict(corpus_pipeline.STAGES)
EXTRA_COLUMNS = [
    "others",
    "size",
    "kept",
    "n_lines",
    "fingerprint",
    "copies",
    "length",
    "offset",
]
CLEAN_TEXTS = {i: made_up.generate_prose(i, 80 + 40 * i) for i in range(12)}
BOILERPLATE_NOTICE = "This made-up notice is at the end of many of the documents."


def count_doc_texts(docs_df) -> Counter:
    return Counter(tuple(row) for row in docs_df.select("doc_id", "text").collect())


def test_each_stage_transforms_the_previous_stage_output(spark):
    rows = [
        (i, f"{text}\n{BOILERPLATE_NOTICE}{'!' * (i % 2)}", "abc"[i % 3])
        for i, text in CLEAN_TEXTS.items()
    ]
    duplicate = CLEAN_TEXTS[3]
    rewrapped = made_up.generate_prose(11, 520).replace("\n", "  ")
    rows += [
        (20, duplicate, "a"),
        (21, rewrapped, "b"),
        (22, "too short", "c"),
        (23, None, None),
    ]
    docs_df, stage_outputs = made_up.make_documents_df(spark, rows), {}
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in cleaning_stages:
        result_df = materialize(stage(spark, docs_df, ""))
        assert result_df.dtypes == docs_df.dtypes
        docs_df, stage_outputs[name] = result_df, count_doc_texts(result_df)

    assert stage_outputs["quality_rules"] == Counter(row[:2] for row in rows[:-2])
    deduped_texts = CLEAN_TEXTS | {0: f"{CLEAN_TEXTS[0]}\n{BOILERPLATE_NOTICE}"}
    assert stage_outputs["line_dedup"] == Counter(
        [*deduped_texts.items(), (21, rewrapped)]
    )
    assert stage_outputs["simhash_near_dedup"] == Counter(deduped_texts.items())
    assert set(stage_outputs["source_mixing"]) <= set(deduped_texts.items())
    assert max(stage_outputs["source_mixing"].values()) == 2
    assert all(row.n_chars == len(row.text) for row in docs_df.collect())

    slots = [
        (row.sequence_id, row.offset, row.length)
        for row in packing_stage(spark, docs_df, "").collect()
    ]
    total_tokens = sum(
        (len(ids_of(text)) + 1) * n
        for (_, text), n in stage_outputs["source_mixing"].items()
    )
    assert sum(fills(slots)) == total_tokens


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("quality_rules", 4),
        ("line_dedup", 11),
        ("simhash_near_dedup", 11),
        ("source_mixing", None),
        ("best_fit_packing", None),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, name, n_rows):
    rows = [
        (i, text, [None, "a"][i % 2]) for i, text in enumerate(made_up.EDGE_CASE_TEXTS)
    ]
    rows += [
        (50, CLEAN_TEXTS[1], "b"),
        (50, CLEAN_TEXTS[1], "b"),
        (None, CLEAN_TEXTS[2], None),
    ]
    rows += [(51, made_up.generate_prose(51, 20_000), "a")]
    docs_df = made_up.with_extra_columns(
        made_up.make_documents_df(spark, rows), EXTRA_COLUMNS
    )
    result_df = STAGES[name](spark, docs_df, "")
    actual = result_df.collect()
    assert {row.doc_id for row in actual} >= {51}
    assert n_rows in (None, len(actual))
    if name != "best_fit_packing":
        assert result_df.dtypes == docs_df.dtypes and made_up.extra_columns_unchanged(
            actual, EXTRA_COLUMNS
        )
    assert STAGES[name](spark, made_up.make_documents_df(spark, []), "").collect() == []


def test_filters_preserve_short_lines_and_unsupported_language(spark):
    short_lines = ["Chapter 1\nTotal: 100\n}\n是", "Chapter 2\nTotal: 900\n}\n否"]
    texts = [
        f"{CLEAN_TEXTS[1]}\n{short_lines[0]}",
        f"{CLEAN_TEXTS[2]}\n{short_lines[1]}",
        made_up.to_cyrillic(CLEAN_TEXTS[3]),
    ]
    docs_df = made_up.make_documents_df(
        spark, [(i, text, "a") for i, text in enumerate(texts)]
    )
    cleaned_df = STAGES["line_dedup"](
        spark, materialize(STAGES["quality_rules"](spark, docs_df, "")), ""
    )
    assert count_doc_texts(cleaned_df) == Counter(enumerate(texts))


@pytest.fixture(scope="module")
def out_dir(spark, small_dir, tmp_path_factory) -> str:
    """Interrupt and resume a run, check for leaked checkpoints, and return its output directory."""
    output_dir = tmp_path_factory.mktemp("corpus")
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    checkpoints_before = set(checkpoint_dir.glob("*/*"))
    with stop_before_commit("source_mixing"):
        corpus_pipeline.run(spark, small_dir, str(output_dir))
    corpus_pipeline.run(spark, "the input is not read again", str(output_dir))
    assert set(checkpoint_dir.glob("*/*")) == checkpoints_before
    return str(output_dir)


def test_every_sequence_can_be_rebuilt_from_stage_outputs(spark, out_dir):
    mixed_rows, packed_rows, sequences = (
        corpus_pipeline.read_stage_output(spark, out_dir, name).collect()
        for name in ("source_mixing", "best_fit_packing", "sequences")
    )
    tokens_by_doc = {row.doc_id: [*ids_of(row.text), 0] for row in mixed_rows}
    rebuilt = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        rebuilt[row.sequence_id] += tokens_by_doc[row.doc_id][
            row.start : row.start + row.length
        ]
    assert {
        row.sequence_id: np.frombuffer(row.ids, "<u2").tolist() for row in sequences
    } == rebuilt
    assert sum(map(len, rebuilt.values())) == sum(
        len(tokens_by_doc[row.doc_id]) for row in mixed_rows
    )
    assert len(tokens_by_doc) < len(mixed_rows)
    assert all(len(set(row.doc_ids)) == len(row.doc_ids) for row in sequences)


def test_run_packs_only_documents_that_pass_quality_rules(spark, small_dir, out_dir):
    packed_rows = corpus_pipeline.run(spark, small_dir, out_dir).collect()
    passing_ids = {
        row.doc_id
        for row in queries.quality_rules(spark, small_dir).filter("kept").collect()
    }
    assert len(passing_ids) / 2 < len({row.doc_id for row in packed_rows} & passing_ids)
    assert (
        {row.doc_id for row in packed_rows}
        <= passing_ids
        < {row["doc_id"] for row in brute_force.read(small_dir, "documents")}
    )
    assert (
        max(fills([(row.sequence_id, row.offset, row.length) for row in packed_rows]))
        == 2048
    )
