"""Documents are split into pieces, which are packed into sequences by best-fit decreasing."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gatecast.llm import queries
from gatecast.llm.packing import assemble_sequences, pack_pieces, plan_slots
from gatecast.llm.pieces import TokenEncoder, tokenize_into_pieces
from gatecast.operators.frames import create_local_df
from tests.llm import brute_force, made_up

TOKENIZER_FILE = queries.get_tokenizer_path(queries.PACKING_TOKENIZER)
TOKENIZER = Tokenizer.from_file(TOKENIZER_FILE)
ENCODER = TokenEncoder(TOKENIZER.to_str())
PIECE_SCHEMA = "doc_id long, piece int, length long"


def ids_of(text: str | None) -> list[int]:
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


def fills(slots: list[tuple[int, int, int]]) -> list[int]:
    """Assert ``(sequence, offset, length)`` slots are contiguous; return sorted sequence lengths."""
    token_counts = defaultdict(int)
    for sequence, offset, length in sorted(slots):
        assert offset == token_counts[sequence]
        token_counts[sequence] += length
    assert list(token_counts) == list(range(len(token_counts)))
    return sorted(token_counts.values())


@settings(deadline=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_histogram_plan_matches_per_piece_best_fit(histogram):
    runs = plan_slots(histogram, 24)
    slots = [
        (
            run.first_sequence + sequence_index,
            run.offset + position * run.length,
            run.length,
        )
        for run in runs
        for sequence_index, position in (
            divmod(slot, run.per_sequence) for slot in range(run.pieces)
        )
    ]
    assert Counter(length for *_, length in slots) == histogram
    remaining_capacities = brute_force.best_fit_decreasing(
        Counter(histogram).elements(), 24
    )
    assert fills(slots) == sorted(24 - remaining for remaining in remaining_capacities)


def test_plan_does_not_grow_with_the_number_of_pieces():
    rng = random.Random(1)
    histogram = {length: rng.randrange(10**12) for length in range(1, 2049)}
    runs = plan_slots(histogram, 2048)
    assert len(runs) < 10 * len(histogram)
    assert sum(run.pieces for run in runs) == sum(histogram.values())


def test_every_row_gets_a_unique_slot_when_lengths_are_skewed(spark):
    rng = random.Random(2)
    rows = [(i, 0, rng.choice([7, rng.randint(1, 32)])) for i in range(400)]
    rows += [rows[0]] * 5 + [(None, 0, 3), (None, None, 3)]
    extra_columns = ["slice", "count", "pieces", "rank"]
    pieces_df = made_up.with_extra_columns(
        create_local_df(spark, rows, PIECE_SCHEMA), [*extra_columns, "offset"]
    )
    packed_rows = pack_pieces(pieces_df.repartition(5), 32).collect()

    assert Counter(row[:3] for row in packed_rows) == Counter(rows)
    assert made_up.extra_columns_unchanged(packed_rows, extra_columns)
    remaining_capacities = brute_force.best_fit_decreasing(
        (length for *_, length in rows), 32
    )
    slots = [(row.sequence_id, row.offset, row.length) for row in packed_rows]
    assert fills(slots) == sorted(32 - remaining for remaining in remaining_capacities)
    assert Counter(pack_pieces(pieces_df.coalesce(1), 32).collect()) == Counter(
        packed_rows
    )


def test_each_epoch_is_packed_separately_by_best_fit(spark):
    rng = random.Random(3)
    lengths = [rng.randint(1, 32) for _ in range(200)]
    rows = [
        (i, 0, length, copy)
        for i, length in enumerate(lengths)
        for copy in range(1 + i % 2)
    ]
    packed_rows = pack_pieces(
        create_local_df(spark, rows, f"{PIECE_SCHEMA}, copy int"), 32, epochs=3
    ).collect()
    first_epoch_ids, second_epoch_ids = (
        [row.sequence_id for row in packed_rows if row["copy"] == c] for c in (0, 1)
    )
    assert max(first_epoch_ids) < min(second_epoch_ids)
    remaining_by_epoch = [
        brute_force.best_fit_decreasing(epoch_lengths, 32)
        for epoch_lengths in (lengths, lengths[1::2])
    ]
    slots = [(row.sequence_id, row.offset, row.length) for row in packed_rows]
    assert fills(slots) == sorted(
        32 - remaining for capacities in remaining_by_epoch for remaining in capacities
    )


@pytest.mark.parametrize("length", [None, 0, 33])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces have no length"):
        pack_pieces(
            create_local_df(spark, [(1, 0, 5), (2, 0, length)], PIECE_SCHEMA), 32
        )


@settings(deadline=None, max_examples=500)
@given(
    st.text() | st.text(" \n\t\r\x1c\x85\xa0'stdA1é½.") | st.just("a<|endoftext|> b")
)
def test_encoder_matches_tokenizer_ids(text):
    assert ENCODER.encode(text).tolist() == ids_of(text)


def test_packed_sequences_contain_exactly_the_document_token_ids(spark):
    texts = [
        *made_up.EDGE_CASE_TEXTS,
        made_up.generate_prose(1, 700),
        " a" * 63,
        " a" * 64,
        "x" * 30_000,
    ]
    docs_df = made_up.with_extra_columns(
        made_up.make_enumerated_texts_df(spark, texts), ["length", "ids", "piece"]
    )
    packed_df = pack_pieces(tokenize_into_pieces(docs_df, TOKENIZER_FILE, 64), 64)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }

    tokens_by_doc = defaultdict(list)
    for row in packed_df.orderBy("doc_id", "piece").collect():
        assert row.start == len(tokens_by_doc[row.doc_id])
        assert row.length == 64 or row.piece == 0
        tokens_by_doc[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert tokens_by_doc == {i: [*ids_of(text), 0] for i, text in enumerate(texts)}
    assert sum(map(len, sequences.values())) == sum(map(len, tokens_by_doc.values()))
    assert max(map(len, sequences.values())) == 64


def test_empty_input_returns_no_sequences(spark):
    assert (
        queries.build_sequence_layout(
            made_up.make_enumerated_texts_df(spark, [])
        ).collect()
        == []
    )
