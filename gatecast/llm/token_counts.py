"""Count greedy WordPiece tokens in linear time without materializing the tokens.

The vocabulary is compiled into a trie with failure links (Song et al., "Fast WordPiece
Tokenization", 2021). The published automaton stores the tokens emitted by each failure transition;
this implementation stores only their count.
"""

import json
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from gatecast.llm.columns import null_to_empty

CONTINUATION_PREFIX = "##"
_WORD_CACHE_SIZE = 1 << 18
_MAX_CACHED_WORD_LENGTH = 64
_START, _INSIDE, _NOWHERE = 0, 1, -1


class WordPieceCounter:
    """Token-counting automaton for a vocabulary whose continuation tokens start with ``##``."""

    def __init__(self, vocabulary: Iterable[str]) -> None:
        self.children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(token) for token in vocabulary if token}
        # Per node: the failure link to follow when no child matches the next character, and the
        # number of tokens emitted by following it.
        self.failure = [_NOWHERE] * len(self.children)
        self.popped = [0] * len(self.children)
        queue = deque([_START, _INSIDE])
        while queue:
            parent = queue.popleft()
            for char, node in self.children[parent].items():
                if node in terminal_nodes:
                    self.failure[node], self.popped[node] = _INSIDE, 1
                else:
                    self._link(node, parent, char)
                queue.append(node)

    def count(self, word: str) -> int:
        """Count tokens by greedy longest match. An untokenizable word is one unknown token."""
        children = self.children
        failure = self.failure
        popped = self.popped
        node, token_count = _START, 0
        for char in word:
            while char not in children[node]:
                token_count += popped[node]
                node = failure[node]
                if node == _NOWHERE:
                    return 1
            node = children[node][char]
        while node > _INSIDE:
            token_count += popped[node]
            node = failure[node]
        return 1 if node == _NOWHERE else token_count

    def _insert(self, token: str) -> int:
        is_continuation = (
            token.startswith(CONTINUATION_PREFIX) and token != CONTINUATION_PREFIX
        )
        node = _INSIDE if is_continuation else _START
        for char in (
            token.removeprefix(CONTINUATION_PREFIX) if is_continuation else token
        ):
            node = self.children[node].setdefault(char, len(self.children))
            if node == len(self.children):
                self.children.append({})
        return node

    def _link(self, node: int, parent: int, char: str) -> None:
        target = self.failure[parent]
        token_count = self.popped[parent]
        while target != _NOWHERE and char not in self.children[target]:
            token_count += self.popped[target]
            target = self.failure[target]
        if target != _NOWHERE:
            self.failure[node], self.popped[node] = (
                self.children[target][char],
                token_count,
            )


def read_vocabulary(path: str) -> list[str]:
    """Load tokens from a SentencePiece ``.model``, a WordPiece ``.json`` or a line-delimited file.

    SentencePiece marks word-initial tokens rather than continuation tokens and allows any single
    character to start a word, so its vocabulary is converted to the WordPiece convention.
    """
    file = Path(path)
    if file.suffix == ".json":
        model = json.loads(file.read_text("utf-8"))["model"]
        if model.get("continuing_subword_prefix") != CONTINUATION_PREFIX:
            raise ValueError(f"{path} is not a word-piece vocabulary.")
        return list(model["vocab"])
    if file.suffix != ".model":
        return file.read_text("utf-8").split("\n")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_token_checks = (model.is_byte, model.is_control, model.is_unknown)
    pieces = [
        model.id_to_piece(i)
        for i in range(len(model))
        if not any(check(i) for check in special_token_checks)
    ]
    initial_pieces = {
        piece.removeprefix("▁")
        for piece in pieces
        if piece[0] == "▁" or len(piece) == 1
    }
    continuation_pieces = {
        CONTINUATION_PREFIX + piece for piece in pieces if piece[0] != "▁"
    }
    return sorted(
        {
            piece
            for piece in initial_pieces
            if piece and piece[:2] != CONTINUATION_PREFIX
        }
        | continuation_pieces
    )


def with_token_counts(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Add ``n_tokens``, the WordPiece token count of the full text, split on ASCII whitespace.

    Null and blank texts have zero tokens, and word length is unlimited. No shuffle is needed: only
    the automaton is shipped to tasks, and its size is proportional to the vocabulary.
    """
    counter = WordPieceCounter(vocabulary)

    @arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        def count_uncached(word: bytes) -> int:
            return counter.count(word.decode(errors="replace"))

        count_cached = lru_cache(_WORD_CACHE_SIZE)(count_uncached)

        def count_text_tokens(text: bytes) -> int:
            words = text.split()
            return sum(
                (count_cached if len(w) <= _MAX_CACHED_WORD_LENGTH else count_uncached)(
                    w
                )
                for w in words
            )

        for texts in batches:
            yield pa.array(
                (count_text_tokens(text.as_py()) for text in texts), pa.int64()
            )

    return docs.withColumn(
        "n_tokens", count_tokens(null_to_empty("text").cast("binary"))
    )
