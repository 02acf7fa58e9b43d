"""Each report matches its brute-force reference on full tables with production settings."""

import hashlib
import html
import re
import subprocess
import sys
import zlib
from base64 import b32encode
from collections import Counter
from itertools import cycle
from pathlib import Path

import numpy as np
import pytest

from gatecast.llm import queries
from gatecast.llm.token_counts import read_vocabulary
from tests.llm import brute_force
from tests.llm.test_packing import fills, ids_of


@pytest.fixture(scope="module")
def texts(small_dir) -> dict[int, str | None]:
    rows = sorted(
        brute_force.read(small_dir, "documents"), key=lambda row: row["doc_id"]
    )
    return {row["doc_id"]: row["text"] for row in rows}


def collect_by_id(report_df) -> dict:
    rows = report_df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_packing(spark, small_dir, texts):
    rows = (
        queries.best_fit_packing(spark, small_dir).orderBy("doc_id", "piece").collect()
    )
    tokens_by_doc = {
        i: np.array([*ids_of(text), 0], "<u4") for i, text in texts.items()
    }
    packed_counts = Counter()
    for row in rows:
        assert row.start == packed_counts[row.doc_id] and (
            row.length == 2048 or row.piece == 0
        )
        packed_counts[row.doc_id] += row.length
        assert row.ids_crc32 == zlib.crc32(
            tokens_by_doc[row.doc_id][row.start : packed_counts[row.doc_id]].tobytes()
        )
    assert packed_counts == {
        i: len(token_ids) for i, token_ids in tokens_by_doc.items()
    }
    remaining_capacities = brute_force.best_fit_decreasing(
        (row.length for row in rows), 2048
    )
    slots = [(row.sequence_id, row.offset, row.length) for row in rows]
    assert fills(slots) == sorted(
        2048 - remaining for remaining in remaining_capacities
    )


def test_token_counts(spark, small_dir, texts):
    vocabulary = set(
        read_vocabulary(queries.get_tokenizer_path(queries.COUNTING_VOCABULARY))
    )
    expected = {
        i: sum(
            brute_force.count_word_pieces(word, vocabulary)
            for word in brute_force.words(text)
        )
        for i, text in texts.items()
    }
    assert dict(queries.token_counts(spark, small_dir).collect()) == expected


def test_source_mix(spark, small_dir, texts):
    rows = collect_by_id(queries.source_mix(spark, small_dir))
    assert {i: row["size"] for i, row in rows.items()} == {
        i: len(brute_force.words(text)) for i, text in texts.items()
    }
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in rows.values():
        assert row.taken in (0, row["size"], 2 * row["size"])
        sizes[row.source] += row["size"]
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row["size"])
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = brute_force.compute_mixture_targets(
        sizes, dict(zip(sorted_sources, cycle((5, 2, 1)))), 1.5, 2
    )
    for row in rows.values():
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in sizes
    )


def test_quality_counts_and_agreement_with_labels(spark, data_dir):
    rows = collect_by_id(queries.quality_rules(spark, data_dir))
    for document in brute_force.read(data_dir, "documents"):
        row, counts = rows[document["doc_id"]], brute_force.quality_counts(
            document["text"]
        )
        assert {name: row[name] for name in counts} == counts
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    labelled = [
        (rows[r["doc_id"]], r["quality"]) for r in brute_force.read(data_dir, "labels")
    ]
    assert (
        np.mean(
            [
                row.kept
                for row, is_high_quality in labelled
                if is_high_quality and not row.base_failed
            ]
        )
        > 0.97
    )
    assert (
        np.mean([row.kept for row, is_high_quality in labelled if not is_high_quality])
        < 0.1
    )


def test_simhash_components(spark, small_dir, texts):
    fingerprints = {i: brute_force.simhash(text) for i, text in texts.items()}
    components = brute_force.simhash_components(fingerprints, 4)
    expected = {i: (i, f"{fingerprints[i]:016x}", components[i]) for i in texts}
    assert collect_by_id(queries.simhash_components(spark, small_dir)) == expected


def test_line_dedup(spark, small_dir, texts):
    rows = collect_by_id(queries.line_dedup(spark, small_dir))
    expected = brute_force.remove_duplicate_lines(
        list(texts.values()), **queries.LINE_DEDUP_OPTIONS
    )
    assert [rows[i].text for i in texts] == expected


def test_personal_data(spark, data_dir):
    rows = collect_by_id(queries.personal_data(spark, data_dir))
    for document in brute_force.read(data_dir, "documents"):
        row, spans = rows[document["doc_id"]], brute_force.find_core_pii_spans(
            document["text"]
        )
        serialized_spans, counts = [
            ":".join(map(str, span)) for span in spans
        ], Counter(s[0] for s in spans)
        assert row[1:5] == tuple(
            counts[kind] for kind in ("email", "ip", "card", "phone")
        )
        assert row.base_sha256 == sha256(",".join(serialized_spans).encode())
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_main_text(spark, data_dir):
    rows = collect_by_id(queries.main_text(spark, data_dir))
    for page in brute_force.read(data_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            re.sub("<[^>]*>", "", block) for block in re.split("<p>|</h1>", article)
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        assert rows[page["page_id"]] == (page["page_id"], page["url"], text, len(text))


def test_repeated_passages(spark, small_dir, texts):
    rows = collect_by_id(queries.repeated_passages(spark, small_dir))
    for i, spans in zip(
        texts, brute_force.find_duplicate_spans(list(texts.values()), 100), strict=True
    ):
        n_bytes = len((texts[i] or "").encode())
        deduped_bytes = brute_force.without_runs(texts[i], spans)
        assert rows[i] == (
            i,
            n_bytes,
            n_bytes - len(deduped_bytes),
            len(spans),
            sha256(deduped_bytes),
        )


def test_vector_codes(spark, data_dir):
    embedding_rows = sorted(
        brute_force.read(data_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    codes, errors, codebooks = brute_force.product_quantize(
        [row["embedding"] for row in embedding_rows], 4, 256, 4
    )
    error_by_label = Counter()
    digest = sha256(",".join(map(str, codebooks.ravel())).encode())
    for row, error in zip(embedding_rows, errors, strict=True):
        error_by_label[row["label"]] += error
    assert collect_by_id(queries.vector_codes(spark, data_dir)) == {
        row["vec_id"]: (
            row["vec_id"],
            code.hex(),
            error,
            error_by_label[row["label"]],
            digest,
        )
        for row, code, error in zip(embedding_rows, codes, errors, strict=True)
    }


def test_archived_pages(spark, data_dir):
    first_id_by_payload, expected = {}, {}
    for page in sorted(
        brute_force.read(data_dir, "pages"), key=lambda row: row["page_id"]
    ):
        i = page["page_id"]
        payload = (page["html"] or "").encode()
        original_id = first_id_by_payload.setdefault(payload, i)
        record_fields = (
            ("response", None) if original_id == i else ("revisit", original_id)
        )
        expected[i] = (
            i,
            len(payload),
            b32encode(hashlib.sha1(payload).digest()).decode(),
            *record_fields,
        )
    assert collect_by_id(queries.archived_pages(spark, data_dir)) == expected


def test_reports_can_be_imported_without_optional_dependencies():
    blocked_modules = dict.fromkeys(
        ["tokenizers", "tiktoken", "sentencepiece", "zstandard"]
    )
    program = (
        f"import sys; sys.modules.update({blocked_modules}); import {queries.__name__}"
    )
    subprocess.run(
        [sys.executable, "-c", program], check=True, cwd=Path(__file__).parents[2]
    )
