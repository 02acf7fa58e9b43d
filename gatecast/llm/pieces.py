"""Tokenize documents and split the token ids into pieces that each fit in one training sequence."""

import json
import re
import zlib
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from gatecast.llm.columns import index_range, null_to_empty

# Pre-tokenization pattern for byte-level BPE. These tokenizers also split before the last character
# of a whitespace run. Applying that split separately avoids a slow lookahead in this pattern.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
)
_WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_BEFORE_LAST_SPACE_PATTERN = re.compile(
    f"[{_WHITESPACE_CHARS}](?=[{_WHITESPACE_CHARS}][^{_WHITESPACE_CHARS}])"
)

_PIECES_DDL = "doc_id long, piece int, start long, length long, ids binary, ids_crc32 long, copies long"
_ROWS_PER_BATCH = 256
_LONG_TEXT_CHARS = 20_000
# Any run of twice this length covers a whole block, so checking only block starts detects it.
_BLOCK_CHARS = 2500
_LONG_RUN_PATTERN = re.compile(rf"\S{{{_BLOCK_CHARS}}}|\s{{{_BLOCK_CHARS}}}")


class TokenEncoder:
    """Encode text to the same ids as the ``tokenizers`` library, without adding special tokens.

    For plain byte-level BPE, ``tiktoken`` produces identical ids several times faster. This fast
    path uses the tokenizer file's vocabulary, and is skipped for texts that contain added tokens
    or very long runs of whitespace or non-whitespace characters.
    """

    def __init__(self, definition: str) -> None:
        self.definition = definition

    def encode(self, text: str) -> np.ndarray:
        block_starts = (
            range(0, len(text), _BLOCK_CHARS) if len(text) > _LONG_TEXT_CHARS else ()
        )
        has_long_run = any(
            _LONG_RUN_PATTERN.match(text, start) for start in block_starts
        )
        if (
            self._quick
            and not has_long_run
            and not any(token in text for token in self._added)
        ):
            boundaries = [
                0,
                *(space.end() for space in _BEFORE_LAST_SPACE_PATTERN.finditer(text)),
                len(text),
            ]
            encode = partial(self._quick.encode_to_numpy, disallowed_special=())
            return np.concatenate(
                [encode(text[start:end]) for start, end in pairwise(boundaries)]
            )
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _added(self) -> list[str]:
        return [
            token["content"] for token in json.loads(self.definition)["added_tokens"]
        ]

    @cached_property
    def _quick(self) -> tiktoken.Encoding | None:
        spec = json.loads(self.definition)
        if not _is_plain_byte_level(spec):
            return None
        # Byte-level vocabularies store printable bytes as is and map the rest to code points from 256.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        non_printable = [byte for byte in range(256) if byte not in printable]
        code_point_to_byte = dict(enumerate(non_printable, 256))
        ranks = {
            token.translate(code_point_to_byte).encode("latin-1"): rank
            for token, rank in spec["model"]["vocab"].items()
            if token not in self._added
        }
        return tiktoken.Encoding(
            "file",
            pat_str=BYTE_LEVEL_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int = 2048,
    eos_token_id: int = 0,
    bytes_per_id: int = 4,
    copies: Column | None = None,
) -> DataFrame:
    """Tokenize each document into rows of ``(doc_id, piece, start, length, ids, ...)``.

    ``eos_token_id`` is appended to every document. ``ids`` holds little-endian unsigned integers
    of ``bytes_per_id`` bytes, and ``ids_crc32`` is their checksum at four bytes per id. Only
    documents longer than ``max_length`` tokens are split: the first piece holds the remainder and
    the rest are full length. Null or empty text yields the single piece ``[eos_token_id]``, and
    duplicate rows yield duplicate pieces. A row with multiple ``copies`` is tokenized once, and
    its pieces are emitted once per zero-based ``copy`` index.
    """
    encoder = TokenEncoder(Path(tokenizer_path).read_text("utf-8"))

    def tokenize_document(
        doc_id: int | None, text: bytes, copy_count: int
    ) -> Iterator[tuple]:
        ids = np.append(
            encoder.encode(text.decode(errors="replace")), eos_token_id
        ).astype("<u4")
        if int(ids.max()) >> 8 * bytes_per_id:
            raise ValueError(
                f"The id {ids.max()} does not fit into {bytes_per_id} bytes."
            )
        end_offsets = range((len(ids) - 1) % max_length + 1, len(ids) + 1, max_length)
        for piece_index, end in enumerate(end_offsets):
            piece_ids = ids[(start := max(end - max_length, 0)) : end]
            id_bytes = piece_ids.astype(f"<u{bytes_per_id}").tobytes()
            yield doc_id, piece_index, start, end - start, id_bytes, zlib.crc32(
                piece_ids
            ), copy_count

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _ROWS_PER_BATCH):
                columns = batch.slice(offset, _ROWS_PER_BATCH).to_pydict().values()
                rows = [
                    piece
                    for row in zip(*columns, strict=True)
                    for piece in tokenize_document(*row)
                ]
                yield pa.record_batch(list(zip(*rows, strict=True)), arrow_schema)

    arrow_schema = to_arrow_schema(StructType.fromDDL(_PIECES_DDL))
    copies_col = lit(1 if copies is None else copies).cast("long").alias("copies")
    texts_df = docs.select(
        col("doc_id").cast("long"), null_to_empty("text").cast("binary"), copies_col
    )
    pieces_df = texts_df.mapInArrow(tokenize_batches, _PIECES_DDL)
    return pieces_df.withColumn("copy", explode(index_range(col("copies")))).drop(
        "copies"
    )


def _is_plain_byte_level(spec: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE with ids assigned in merge order."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        model["type"] != "BPE"
        or spec["normalizer"]
        or any(model.get(name) for name in unsupported_options)
    ):
        return False
    if pre_tokenizer.get("type") != "ByteLevel" or pre_tokenizer["add_prefix_space"]:
        return False
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return pre_tokenizer.get("use_regex", True) and merge_ids == list(
        range(256, 256 + len(merge_ids))
    )
