"""Exact and near-duplicate line removal using only built-in Spark functions.

Two lines are within ``k`` edits only if deleting at most ``k`` characters from each makes them
equal (Bocek et al., "Fast Similarity Search in Large Dictionaries", 2007). These deletion variants
are hashed and joined, and each candidate pair is verified by its edit distance.

Exact duplicates are removed first. For one edit, two lossless filters then skip variant generation
for most lines: near duplicates share a prefix or a suffix, and match in all but one short window.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_distinct,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    format_string,
    get,
    greatest,
    inline,
    left,
    levenshtein,
    lit,
    ltrim,
    posexplode,
    regexp_extract_all,
    right,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from gatecast.llm.columns import index_range, bind_once, null_to_empty, prefix_scan
from gatecast.llm.documents import (
    DOC_KEY_COLUMNS,
    select_keyed_text,
    join_doc_attributes,
)
from gatecast.storage.shared import Materializer, materialize, scratch


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_chars: int = 1, min_near_chars: int = 1
) -> DataFrame:
    """Remove from ``text`` each line within ``max_edits`` edits of an earlier line of the input.

    Lines are delimited by ``\\n`` and may be of any length. The earlier line may be in the same
    document, and may itself be removed. Short lines are often similar by chance, such as
    "Chapter 1" and "Chapter 2", so lines shorter than ``min_chars`` are always kept, and lines
    shorter than ``min_near_chars`` match only exact duplicates. Both thresholds ignore leading and
    trailing whitespace.

    All rows are preserved, null text becomes an empty string, and ``n_lines`` and
    ``n_removed_lines`` are added. A line of n characters has about n ** max_edits variants, so more
    than one edit is practical only for short lines.
    """
    if max_edits < 0:
        raise ValueError("The number of edits cannot be negative.")

    def is_eligible(line: Column) -> Column:
        return _has_min_chars(line, min_chars)

    with scratch(docs.sparkSession) as store:
        first_occurrences = store(
            _find_first_occurrences(
                select_keyed_text(docs), is_eligible, min_near_chars
            )
        )
        kept_positions = first_occurrences.select("place")
        if max_edits > 0:
            candidates = _build_candidate_substrings(
                docs, first_occurrences.dropna(subset="ends"), max_edits, store
            )
            kept_positions = kept_positions.join(
                _find_near_duplicates(candidates, max_edits, store),
                "place",
                "left_anti",
            )
        kept_lines_by_doc = materialize(_group_by_document(kept_positions))

    def build_output_columns(doc_attrs: Column) -> dict[str, Column]:
        lines = split(null_to_empty("text"), "\n")

        def rebuild_text(doc_lines: Column) -> Column:
            exempt_indices = F.filter(
                index_range(size(doc_lines)), lambda i: ~is_eligible(doc_lines[i])
            )
            kept_indices = concat(exempt_indices, coalesce(doc_attrs.numbers, array()))
            return array_join(
                transform(sort_array(kept_indices), lambda i: doc_lines[i]), "\n"
            )

        n_eligible = size(F.filter(lines, lambda line: is_eligible(line)))
        n_kept = coalesce(size(doc_attrs.numbers), lit(0))
        return {
            "text": bind_once(lines, rebuild_text),
            "n_lines": size(lines).cast("long"),
            "n_removed_lines": (n_eligible - n_kept).cast("long"),
        }

    return join_doc_attributes(docs, kept_lines_by_doc, build_output_columns)


def _has_min_chars(line: Column, min_chars: int) -> Column:
    """Check that a line is not blank and has at least ``min_chars`` characters after trimming."""
    return line.rlike(rf"(?s)\A\s*+.{{{max(min_chars - 1, 0)}}}\s*+\S")


def _find_first_occurrences(
    docs: DataFrame, is_eligible: Callable[[Column], Column], min_near_chars: int
) -> DataFrame:
    """Return the earliest position (``place``) and affix keys (``ends``) of each distinct line.

    Lines are deduplicated by a 128-bit hash. One edit leaves the first or the last half of the
    shorter line intact, so prefixes and suffixes serve as blocking keys. Rounding the half length
    down to three significant bits gives most lines the same affix length whether they are the
    shorter or the longer of a pair, so they need two keys instead of four. ``ends`` is null for
    lines shorter than ``min_near_chars``.
    """
    line = col("line")

    def round_half_length(length: Column) -> Column:
        half_length = shiftright(length, 1)
        dropped_bits = greatest(F.length(F.bin(half_length)) - 3, lit(0))
        return half_length - half_length % F.pow(2, dropped_bits).cast("int")

    def hash_affixes(affix_length: Column) -> Column:
        prefix = left(line, affix_length)
        suffix = right(line, affix_length)
        return array(xxhash64(lit("head"), prefix), xxhash64(lit("tail"), suffix))

    affix_lengths = bind_once(
        F.length(line),
        lambda n: array_distinct(array(round_half_length(n), round_half_length(n - 1))),
    )
    lines = docs.select(
        *DOC_KEY_COLUMNS, posexplode(split("text", "\n")).alias("number", "line")
    )
    affix_keys = flatten(transform(affix_lengths, hash_affixes))
    hashed = lines.filter(is_eligible(line)).select(
        struct(*DOC_KEY_COLUMNS, "number").alias("place"),
        xxhash64(line).alias("high"),
        xxhash64(lit("low"), line).alias("low"),
        when(_has_min_chars(line, min_near_chars), affix_keys).alias("ends"),
    )
    first_occurrences = hashed.groupBy("high", "low").agg(
        F.min("place"), any_value("ends")
    )
    return first_occurrences.drop("high", "low").toDF("place", "ends")


def _build_candidate_substrings(
    docs: DataFrame, first_occurrences: DataFrame, max_edits: int, store: Materializer
) -> DataFrame:
    """Return the substrings that need variants, with a blocking ``key`` near duplicates share."""
    if max_edits > 1:
        lines = store(_lookup_line_text(docs, first_occurrences))
        return lines.select("place", lit(0).alias("key"), col("line").alias("core"))
    candidates = _filter_shared_keys(
        first_occurrences.select("place", explode("ends").alias("key")), store
    )
    return store(
        _filter_shared_keys(
            _split_into_windows(store(_lookup_line_text(docs, candidates))), store
        )
    )


def _filter_shared_keys(df: DataFrame, store: Materializer) -> DataFrame:
    """Keep the rows whose ``key`` occurs at more than one position.

    The shared keys are materialized so that Spark can split a skewed join across tasks.
    """
    is_shared = F.min(xxhash64("place")) < F.max(xxhash64("place"))
    shared_keys = (
        df.groupBy("key")
        .agg(is_shared.alias("is_shared"))
        .filter("is_shared")
        .select("key")
    )
    return df.join(store(shared_keys), "key", "left_semi")


def _group_by_document(positions: DataFrame) -> DataFrame:
    return (
        positions.select("place.*")
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(collect_set("number").alias("numbers"))
    )


def _lookup_line_text(docs: DataFrame, positions: DataFrame) -> DataFrame:
    def build_lines_column(doc_attrs: Column) -> dict[str, Column]:
        def select_lines(lines: Column) -> Column:
            def build_line_struct(i: Column) -> Column:
                position = struct(
                    *(doc_attrs[name].alias(name) for name in DOC_KEY_COLUMNS),
                    i.alias("number"),
                )
                return struct(position.alias("place"), lines[i].alias("line"))

            return transform(doc_attrs.numbers, build_line_struct)

        return {"lines": bind_once(split("text", "\n"), select_lines)}

    joined = join_doc_attributes(
        docs.select("doc_id", "text"),
        _group_by_document(positions),
        build_lines_column,
        "inner",
    )
    # Duplicate rows emit their lines twice, which adds a little work but does not affect the result.
    return joined.select(inline("lines"))


def _split_into_windows(lines: DataFrame) -> DataFrame:
    """Return one row per window, with its text as ``core`` and the rest of the line hashed as ``key``.

    A line of length n is split into windows of about sqrt(n) characters, once as is and once
    assuming it contains an inserted character. Lines one edit apart then share a key, and the edit
    falls within their ``core`` values. Each window is hashed once and keys combine these hashes,
    so the cost is linear in the line length.
    """
    n_inserted = col("gained")
    base_length = col("base")
    pattern = format_string("(?s).{1,%d}+", greatest(ceil(sqrt(base_length)), lit(1)))

    def extract_windows(start: Column) -> Column:
        return regexp_extract_all(substring("line", start + 1, base_length), pattern, 0)

    def hash_windows(windows: Column) -> Column:
        return transform(windows, lambda window, i: xxhash64(i, window))

    def xor(a: Column, b: Column) -> Column:
        return a.bitwiseXOR(b)

    # Windows before an insertion are unshifted (`early`); those after it are shifted by one (`late`).
    def build_keyed_windows(alignments: Column) -> Column:
        total_xor = aggregate(hash_windows(alignments.late), lit(0).cast("long"), xor)
        prefix_deltas = prefix_scan(
            zip_with(
                hash_windows(alignments.early), hash_windows(alignments.late), xor
            ),
            xor,
        )
        checksums = struct(
            total_xor.alias("total"),
            when(n_inserted == 1, prefix_deltas).alias("changes"),
        )
        return bind_once(
            checksums,
            lambda bound_checksums: transform(
                alignments.late, make_window_builder(alignments.early, bound_checksums)
            ),
        )

    def make_window_builder(
        unshifted_windows: Column, checksums: Column
    ) -> Callable[[Column, Column], Column]:
        def build_window_struct(shifted_window: Column, i: Column) -> Column:
            prefix_delta = coalesce(get(checksums.changes, i - 1), lit(0))
            key = xxhash64(
                base_length,
                i,
                xor(xor(checksums.total, xxhash64(i, shifted_window)), prefix_delta),
            )
            window_text = concat(left(unshifted_windows[i], n_inserted), shifted_window)
            return struct(key.alias("key"), window_text.alias("core"))

        return build_window_struct

    alignments = struct(
        extract_windows(lit(0)).alias("early"),
        extract_windows(n_inserted).alias("late"),
    )
    expanded = lines.withColumn("gained", explode(lit([0, 1])))
    expanded = expanded.withColumn("base", F.length("line") - n_inserted)
    return expanded.select("place", inline(bind_once(alignments, build_keyed_windows)))


def _find_near_duplicates(
    candidates: DataFrame, max_edits: int, store: Materializer
) -> DataFrame:
    """Return positions whose ``core`` is within ``max_edits`` of an earlier one with the same ``key``.

    Substrings that produce a variant through the same deletion pattern (``shape``) are equally
    close to any other substring. Only the earliest per pattern is therefore joined, regardless of
    how many lines share the variant.
    """
    variants_by_depth = [
        candidates.withColumns({"variant": col("core"), "shape": lit(0).cast("long")})
    ]
    for _ in range(max_edits):
        variants_by_depth.append(_expand_deletion_variants(variants_by_depth[-1]))
    variants = reduce(DataFrame.unionByName, variants_by_depth).select(
        xxhash64("key", "variant").alias("key"), "shape", "place", "core"
    )
    earliest = F.min(struct("place", "core")).alias("earliest")
    representatives = (
        variants.groupBy(col("key").alias("rival_key"), "shape")
        .agg(earliest)
        .drop("shape")
    )
    is_near_duplicate = (
        (col("key") == col("rival_key"))
        & (col("earliest.place") < col("place"))
        & (levenshtein("core", "earliest.core", max_edits) >= 0)
    )
    return (
        variants.join(store(representatives), is_near_duplicate, "left_semi")
        .select("place")
        .distinct()
    )


def _expand_deletion_variants(variants: DataFrame) -> DataFrame:
    """Generate one single-character deletion variant per run of identical characters.

    The run's position and length are hashed into ``shape``.
    """
    index, one = col("at"), lit(1)
    char = substr("variant", index + 1, one)
    suffix = substr("variant", index + 1)
    runs = variants.withColumn("at", explode(index_range(F.length("variant"))))
    runs = runs.filter((index == 0) | (char != substr("variant", index, one)))
    updated_columns = {
        "variant": concat(left("variant", index), substr("variant", index + 2)),
        "shape": xxhash64(
            "shape", index, F.length(suffix) - F.length(ltrim(suffix, char))
        ),
    }
    return runs.withColumns(updated_columns).drop("at")
