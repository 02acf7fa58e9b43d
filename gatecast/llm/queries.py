"""Report queries that run each operator with production settings on the tables in a directory.

Operators with extra dependencies are imported lazily, so other queries run without those packages.
"""

import hashlib
import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    struct,
    to_json,
    transform,
    try_sum,
)

from gatecast.llm import (
    extraction,
    lines,
    mixing,
    packing,
    passages,
    pii,
    quality,
    simhash,
)
from gatecast.llm.columns import null_to_empty, words
from gatecast.llm.reading import read_corpus
from gatecast.llm.vector_codes import ProductQuantizer
from gatecast.operators.joins import lookup_join
from gatecast.sources.tables import table_path
from gatecast.storage.shared import materialize, resolve_output_dir

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT_ID = 0
ID_BYTES = 2
PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (5, 2, 1)
MIX_CONFIG = mixing.MixConfig(budget=1.5, max_epochs=2)
SIMHASH_CONFIG = simhash.SimHashConfig(width=4, max_distance=4)
LINE_DEDUP_OPTIONS = {"max_edits": 1, "min_chars": 8, "min_near_chars": 20}
PASSAGE_BYTES = 100
QUANTIZER = ProductQuantizer(parts=4, entries=256, rounds=4, scale=1024)
MIN_REVISIT_BYTES = 0


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, table_path(data_dir, "documents"))


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def build_sequence_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's position in the packed sequences, with a checksum of its token ids."""
    from gatecast.llm import pieces

    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces_df = pieces.tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_LENGTH, END_OF_DOCUMENT_ID
    )
    return packing.pack_pieces(pieces_df.drop("ids", "copy"), SEQUENCE_LENGTH)


def pack_mixed_corpus(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack like ``build_sequence_layout``, keeping ``ids`` and giving each ``copy`` its own epoch."""
    from gatecast.llm import pieces

    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    copy_counts_df = docs.groupBy("doc_id", null_to_empty("text").alias("text")).count()
    tokenize_args = SEQUENCE_LENGTH, END_OF_DOCUMENT_ID, ID_BYTES
    pieces_df = pieces.tokenize_into_pieces(
        copy_counts_df, tokenizer_path, *tokenize_args, copies=col("count")
    )
    return packing.pack_pieces(
        pieces_df, SEQUENCE_LENGTH, math.ceil(MIX_CONFIG.max_epochs)
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document piece after packing into 2,048-token sequences."""
    return build_sequence_layout(read_documents(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count under greedy subword tokenization."""
    from gatecast.llm import token_counts as counting

    vocabulary = counting.read_vocabulary(get_tokenizer_path(COUNTING_VOCABULARY))
    counts_df = counting.with_token_counts(read_documents(spark, data_dir), vocabulary)
    return counts_df.select("doc_id", "n_tokens")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix 1.5 times the corpus size."""
    word_count = size(words("text")).cast("long").alias("size")
    sizes_df = materialize(
        read_documents(spark, data_dir).select("doc_id", "source", word_count)
    )
    weights = mixing.assign_cyclic_weights(sizes_df, SOURCE_WEIGHTS)
    mix_df = mixing.with_copy_counts(sizes_df, weights, MIX_CONFIG, col("size"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main counts, a too-short-or-repetitive flag and its rule results."""
    quality_df = quality.with_quality(read_documents(spark, data_dir))
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_failed = arrays_overlap("broken_rules", lit(["too_short", "repetitive"]))
    return quality_df.select(
        "doc_id",
        *(f"counts.{name}" for name in count_fields),
        base_failed.alias("base_failed"),
        "kept",
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the earliest document in its near-duplicate component."""
    components_df = simhash.with_components(
        read_documents(spark, data_dir), SIMHASH_CONFIG
    )
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return components_df.select("doc_id", fingerprint, "component_id")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document after removing lines within edit distance 1 of an earlier line."""
    deduped_df = lines.remove_repeated_lines(
        read_documents(spark, data_dir), **LINE_DEDUP_OPTIONS
    )
    return deduped_df.select("doc_id", "n_lines", "n_removed_lines", "text")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of the core spans."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    def count_core_spans(kind: str) -> Column:
        return size(F.filter(core_spans, lambda span: span.kind == kind)).cast("long")

    core_spans = F.filter("pii", lambda span: span.core)
    return pii.with_pii_spans(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            count_core_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        sha2(format_spans(core_spans), 256).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page, with boilerplate removed."""
    pages_df = extraction.with_main_text(
        read_corpus(spark, table_path(data_dir, "pages"))
    )
    return pages_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats on repeated passages (100+ bytes) and a digest of the remainder."""
    deduped_df = passages.remove_repeated_passages(
        read_documents(spark, data_dir), PASSAGE_BYTES
    )
    n_bytes = octet_length(null_to_empty("text")).cast("long")
    return deduped_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's 4-byte PQ code and error, its label's total error and a codebook digest."""
    embeddings_df = spark.read.parquet(table_path(data_dir, "embeddings"))
    codebooks = QUANTIZER.fit(embeddings_df)
    label = to_json(struct("label")).alias("label")
    encoded_df = materialize(
        codebooks.encode(embeddings_df).select("vec_id", label, "code", "error")
    )
    label_errors_df = encoded_df.groupBy("label").agg(
        try_sum("error").alias("label_error")
    )
    serialized_codebooks = ",".join(map(str, codebooks.entries.ravel().tolist()))
    return lookup_join(encoded_df, label_errors_df, ["label"]).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(hashlib.sha256(serialized_codebooks.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back and return each page's record metadata."""
    from gatecast.llm import warc

    warc_dir = resolve_output_dir(spark, out_dir, "warc")
    warc.write_warc(
        read_corpus(spark, table_path(data_dir, "pages")), warc_dir, MIN_REVISIT_BYTES
    )
    records_df = warc.resolve_revisits(warc.read_warc(spark, warc_dir, payloads=False))
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
