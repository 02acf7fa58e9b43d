"""The automaton's token counts match greedy longest-match-first WordPiece tokenization."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from gatecast.llm.token_counts import (
    WordPieceCounter,
    read_vocabulary,
    with_token_counts,
)
from tests.llm import brute_force, made_up

STEMS = st.text("abc", min_size=1, max_size=5)
VOCABULARIES = st.sets(STEMS | STEMS.map("##".__add__), max_size=25)
LETTERS = {
    prefix + letter for prefix in ("", "##") for letter in "abcdefghijklmnopqrstuvwxyz."
}
VOCABULARY = LETTERS | {"the", "line", "ba", "##ba", "##co", "##dico", "##aaa", "naïve"}


@settings(deadline=None, max_examples=1000)
@given(VOCABULARIES, st.text("abc", min_size=1, max_size=14))
def test_count_matches_greedy_tokenization_and_tokenizers_library(vocabulary, word):
    reference_model = WordPiece(
        {piece: i for i, piece in enumerate(["[UNK]", *vocabulary])}
    )
    count = WordPieceCounter(vocabulary).count(word)
    assert (
        count
        == brute_force.count_word_pieces(word, vocabulary)
        == len(reference_model.tokenize(word))
    )


def test_runs_in_linear_time_on_worst_case_backtracking_input():
    counter = WordPieceCounter(["a", "##a", "##" + "a" * 5000 + "b"])
    assert counter.count("a" * 1_000_000) == 1_000_000


def test_counts_all_tokens_in_edge_case_long_and_duplicate_rows(spark):
    texts = [*made_up.EDGE_CASE_TEXTS, made_up.generate_prose(1, 20_000), "a" * 5000]
    rows = [*enumerate(texts), (4, texts[4]), (None, "the line")]
    docs_df = made_up.with_extra_columns(
        made_up.make_texts_df(spark, rows), ["n_tokens", "words"]
    )
    actual = with_token_counts(docs_df, VOCABULARY).collect()
    assert len(actual) == len(rows)
    assert made_up.extra_columns_unchanged(actual, ["words"])
    for row in actual:
        piece_counts = (
            brute_force.count_word_pieces(w, VOCABULARY)
            for w in brute_force.words(row.text)
        )
        assert row.n_tokens == sum(piece_counts)


def test_empty_input_returns_no_counts(spark):
    assert (
        with_token_counts(
            made_up.make_enumerated_texts_df(spark, []), VOCABULARY
        ).collect()
        == []
    )


def test_reads_vocabulary_from_text_and_wordpiece_json_files(tmp_path):
    (tmp_path / "vocab.txt").write_text("un\n##der")
    assert read_vocabulary(str(tmp_path / "vocab.txt")) == ["un", "##der"]

    tokenizer_path, model = tmp_path / "tokenizer.json", {
        "vocab": {"un": 0, "##der": 1}
    }
    tokenizer_path.write_text(
        json.dumps({"model": model | {"continuing_subword_prefix": "##"}})
    )
    assert read_vocabulary(str(tokenizer_path)) == ["un", "##der"]
    tokenizer_path.write_text(json.dumps({"model": model}))
    with pytest.raises(ValueError, match="not a word-piece vocabulary"):
        read_vocabulary(str(tokenizer_path))
