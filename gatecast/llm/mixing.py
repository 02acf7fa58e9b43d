"""Weighted mixing of data sources, with a cap on the number of epochs per source.

Target sizes are allocated by water-filling. Each document is then repeated once per full epoch of
its source, and a seeded sample of documents covers the remaining fractional epoch.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from gatecast.llm.columns import index_range, words
from gatecast.llm.documents import unique_column_name
from gatecast.operators.frames import create_local_df
from gatecast.operators.joins import lookup_join
from gatecast.operators.ranks import with_row_numbers
from gatecast.storage.shared import materialize, scratch


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``budget`` times the corpus size, with at most ``max_epochs`` per source.

    Each source is sampled in random buckets of about ``bucket_rows`` documents, or the square root
    of its document count if that is larger. No task holds more than one bucket of a source at once.
    """

    budget: float = 1.5
    max_epochs: float = 2.0
    seed: int = 42
    bucket_rows: int = 4096


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign ``weight_cycle`` round-robin to the sources in code-point order, with null last."""
    sources = docs.select("source").distinct()
    ranked = with_row_numbers(sources, [], [asc_nulls_last("source")], "rank")
    weight = get(
        lit([float(w) for w in weight_cycle]),
        (col("rank") % len(weight_cycle)).cast("int"),
    )
    return ranked.select("source", weight.alias("weight"))


def allocate_source_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` column to sources that have a ``source_size`` and a ``weight``.

    Targets are proportional to the weights and sum to ``budget`` times the total size. Targets
    above ``max_epochs`` times their source's size are clamped and the excess is redistributed,
    until none exceeds its cap. If all are clamped, the total falls short of the budget. Each
    iteration runs one aggregation over the sources.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    water_level, n_clamped = 0.0, -1
    while True:
        is_clamped = cap <= weight * water_level
        totals = sources.agg(
            count_if(is_clamped).alias("n_clamped"),
            (F.sum("source_size") * float(budget)).alias("wanted"),
            F.sum(when(is_clamped, cap).otherwise(0.0)).alias("given"),
            F.sum(when(~is_clamped, weight)).alias("free_weight"),
        ).first()
        if totals.n_clamped == n_clamped or not totals.free_weight:
            return sources.withColumn("target", least(cap, weight * water_level))
        n_clamped = totals.n_clamped
        water_level = max(
            water_level, (totals.wanted - totals.given) / totals.free_weight
        )


def with_copy_counts(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    config: MixConfig = MixConfig(),
    size: Column | None = None,
) -> DataFrame:
    """Add each row's number of ``copies`` in the mix, and its ``source_size`` and ``target``.

    ``weights`` is a mapping from source to weight, or a DataFrame with ``source`` and ``weight``
    columns. Null is treated as a regular source, and sources without a positive weight get zero
    copies. ``size`` defaults to the word count, and a null size counts as 0. Documents are never
    split, so a source misses its target by at most half a document. Rows with the same id and
    source are sampled together. The sample depends only on ids, sizes and the seed.
    """
    spark = docs.sparkSession
    size = coalesce(F.size(words("text")) if size is None else size, lit(0)).cast(
        "long"
    )
    sample_hash = xxhash64(lit(config.seed), "doc_id")
    if not isinstance(weights, DataFrame):
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weights = create_local_df(spark, rows, "source string, weight double")
    with scratch(spark) as store:
        doc_sizes = store(
            docs.select(_source_key(), sample_hash, size).toDF("key", "draw", "size")
        )
        sources = store(_join_source_weights(doc_sizes, weights, config.bucket_rows))
        targets = allocate_source_targets(sources, config.budget, config.max_epochs)
        plan = materialize(_with_boundary_bucket(targets, doc_sizes))
        boundary_sample = materialize(_sample_boundary_bucket(plan, doc_sizes))

    prefix = unique_column_name("mix")

    def prefix_columns(df: DataFrame) -> DataFrame:
        return df.toDF(*(prefix + name for name in df.columns))

    def prefixed_col(name: str) -> Column:
        return col(prefix + name)

    annotated = docs.withColumns(
        {f"{prefix}key": _source_key(), f"{prefix}draw": sample_hash}
    )
    annotated = lookup_join(annotated, prefix_columns(plan), [f"{prefix}key"])
    annotated = lookup_join(
        annotated,
        prefix_columns(boundary_sample),
        [f"{prefix}key", f"{prefix}draw"],
        "left",
    )
    is_sampled = (
        pmod(prefixed_col("draw"), prefixed_col("buckets")) < prefixed_col("edge")
    ) | prefixed_col("chosen")
    output_columns = {
        "source_size": prefixed_col("source_size"),
        "target": prefixed_col("target"),
        "copies": prefixed_col("whole") + when(is_sampled, 1).otherwise(0),
    }
    temp_columns = (name for name in annotated.columns if name.startswith(prefix))
    return annotated.withColumns(output_columns).drop(*temp_columns)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    config: MixConfig = MixConfig(),
    size: Column | None = None,
) -> DataFrame:
    """Return the mix, repeating each row unchanged by its count from ``with_copy_counts``."""
    row_column = unique_column_name("row")
    size = F.size(words("text")) if size is None else size
    packed = docs.select(
        "doc_id", "source", size.alias("size"), struct("*").alias(row_column)
    )
    counted = with_copy_counts(packed, weights, config, col("size"))
    return counted.select(row_column, explode(index_range(col("copies")))).select(
        f"{row_column}.*"
    )


def _source_key() -> Column:
    """Encode the source as a non-null join key."""
    return coalesce(concat(lit("+"), col("source").cast("string")), lit("-"))


def _join_source_weights(
    doc_sizes: DataFrame, weights: DataFrame, bucket_rows: int
) -> DataFrame:
    row_count = count("*")
    sources = doc_sizes.groupBy("key").agg(
        F.sum("size").alias("source_size"),
        ceil(row_count / greatest(lit(bucket_rows), sqrt(row_count))).alias("buckets"),
    )
    source_weights = weights.groupBy(_source_key().alias("key")).agg(
        F.sum("weight").alias("weight")
    )
    non_negative_weight = greatest(col("weight").cast("double"), lit(0.0))
    return sources.join(source_weights, "key", "left").withColumn(
        "weight", non_negative_weight
    )


def _assign_buckets(doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    return lookup_join(doc_sizes, sources, ["key"]).withColumn(
        "bucket", pmod("draw", "buckets")
    )


def _with_boundary_bucket(targets: DataFrame, doc_sizes: DataFrame) -> DataFrame:
    """Add full epochs (``whole``), the boundary bucket (``edge``) and its remaining quota (``rest``).

    The fractional epoch ends in the boundary bucket. All buckets before it get one extra copy.
    """
    full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    plan = targets.withColumn("whole", full_epochs)
    plan = plan.withColumn("quota", col("target") - col("whole") * col("source_size"))
    fractional_sources = plan.filter(col("quota") > 0).select("key", "buckets", "quota")
    buckets = _assign_buckets(doc_sizes, fractional_sources).groupBy(
        "key", "quota", "bucket"
    )
    bucket_sizes = buckets.agg(F.sum("size").alias("size"))
    preceding_size = F.sum("size").over(
        Window.partitionBy("key").orderBy("bucket")
    ) - col("size")
    remaining_quotas = bucket_sizes.withColumn("rest", col("quota") - preceding_size)
    boundaries = remaining_quotas.filter(
        (col("rest") >= 0) & (col("rest") < col("size"))
    )
    boundaries = boundaries.select("key", col("bucket").alias("edge"), "rest")
    return plan.join(boundaries, "key", "left").drop("weight", "quota")


def _sample_boundary_bucket(plan: DataFrame, doc_sizes: DataFrame) -> DataFrame:
    """Select documents from each boundary bucket to fill the source's remaining quota."""

    @arrow_udf("array<long>")
    def select_documents(buckets: pa.Array, remaining_quotas: pa.Array) -> pa.Array:
        pairs = zip(buckets, remaining_quotas.to_pylist(), strict=True)
        return pa.array(
            [_first_fit(bucket.as_py(), quota) for bucket, quota in pairs],
            pa.list_(pa.int64()),
        )

    boundary_rows = _assign_buckets(doc_sizes, plan).filter(
        col("bucket") == col("edge")
    )
    documents = boundary_rows.groupBy("key", "rest", "draw").agg(
        F.sum("size").alias("size")
    )
    sorted_documents = sort_array(collect_list(struct("draw", "size")))
    buckets = documents.groupBy("key", "rest").agg(sorted_documents.alias("documents"))
    selected_hashes = explode(select_documents("documents", "rest")).alias("draw")
    return buckets.select("key", selected_hashes, lit(True).alias("chosen"))


def _first_fit(documents: list[dict], remaining_quota: float) -> list[int]:
    """Select each document that fits, then the smallest skipped one if it reduces the quota error."""
    selected, skipped = [], []
    for document in documents:
        if document["size"] <= remaining_quota:
            selected.append(document["draw"])
            remaining_quota -= document["size"]
        else:
            skipped.append((document["size"], document["draw"]))
    if skipped and min(skipped)[0] < 2 * remaining_quota:
        selected.append(min(skipped)[1])
    return selected
