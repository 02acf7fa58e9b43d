"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is written as Parquet and read
back as the next stage's ``docs``, so losing an executor only reruns tasks of the current stage.
All stages process texts of any length without truncation and return empty output for empty input.
All but the last preserve their input columns, whatever their names; the last reads only ids and
texts.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from gatecast.llm import lines, mixing, packing, quality, queries, simhash
from gatecast.llm.columns import has_word
from gatecast.storage.commits import CommitLog
from gatecast.storage.shared import resolve_output_dir, workspace

SEQUENCES_STAGE = "sequences"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty ones."""
    return quality.filter_by_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines within edit distance 1 of an earlier line, then documents with no words left.

    Very short lines are always kept, and short lines are dropped only as exact duplicates.
    ``n_chars`` is recomputed. Duplicate rows are left for the next stage to drop.
    """
    nested_df = docs.select(
        "doc_id", "text", struct(docs.drop("text")["*"]).alias("others")
    )
    deduped_df = lines.remove_repeated_lines(nested_df, **queries.LINE_DEDUP_OPTIONS)
    deduped_df = deduped_df.filter(has_word(col("text")))
    updated_cols = {"text": col("text"), "n_chars": length("text").cast("long")}
    return deduped_df.select(
        *(updated_cols.get(c, col("others")[c]).alias(c) for c in docs.columns)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row of the earliest document in each near-duplicate cluster.

    Null, empty and blank texts form a single cluster.
    """
    return simhash.drop_near_duplicates(docs, queries.SIMHASH_CONFIG)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting each document 0, 1 or 2 times with its original id.

    A null source is treated as a separate source. Sources with no words are excluded.
    """
    weights = mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return mixing.mix_sources(docs, weights, queries.MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign token ids and a sequence slot to every chunk of every row. Empty text is one token.

    Second copies of duplicated rows are packed into later sequences than all first copies.
    """
    return queries.pack_mixed_corpus(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Writes one table per stage and a ``sequences`` table to ``out_dir``, which defaults to a new
    directory in shared storage. Committed stages are skipped, so an interrupted run resumes where
    it stopped and each corpus needs its own output directory.
    """
    output_dir = resolve_output_dir(spark, out_dir, "corpus")

    def materialize_stage(name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        commit_log = CommitLog(spark, f"{output_dir}/{name}")
        if not commit_log.history():
            with workspace(spark), commit_log.commit() as part:
                compute().write.parquet(commit_log.folder(part), compression="zstd")
        return read_stage_output(spark, output_dir, name)

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return queries.read_documents(spark, sf_dir)
        name, stage = STAGES[num_stages - 1]
        return materialize_stage(
            name, lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    packed_df = run_stages(len(STAGES))
    materialize_stage(SEQUENCES_STAGE, lambda: packing.assemble_sequences(packed_df))
    return packed_df


def read_stage_output(
    spark: SparkSession, out_dir: str, name: str = SEQUENCES_STAGE
) -> DataFrame:
    """Read a stage's committed output, by default the sequences of 16-bit token ids."""
    commit_log = CommitLog(spark, f"{out_dir}/{name}")
    if not (parts := commit_log.current()):
        raise FileNotFoundError(f"No run has finished {name} at {out_dir}")
    return spark.read.parquet(commit_log.folder(parts[-1]))
