"""Stable surrogate keys for file lines that have no id of their own.

An id is a hash of the file name, the line text, and the line's index among its duplicates. Its last
two digits encode the line's split bucket, so any table with the id can derive which side of the
split the flight is on, and duplicates land on the same side. Hash collisions are possible across
billions of lines. A second, independent hash, the fingerprint (``PROOF``), detects them, and the
new line is reassigned to an unused id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    explode,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from gatecast.dictionary import KEY_COLUMN
from gatecast.functions.hashing import percent_bucket
from gatecast.operators.joins import lookup_join
from gatecast.operators.ranks import with_row_numbers
from gatecast.operators.split import SEED
from gatecast.storage.shared import checkpoint

PROOF, MOVED_FROM = "id_proof", "moved_from"

_HASH_BITS = 56
_REPEATS_PER_ARRAY = 100_000
# Priority on an id collision: a stored line, then any other existing id, then the lowest attempt.
_STORED, _TAKEN = -2, -1


def get_split_bucket(flight_id: Column | str = KEY_COLUMN) -> Column:
    """Extract the source line's split bucket from an id."""
    return pmod(flight_id, lit(100)).cast("int")


def assign_ids(lines: DataFrame) -> DataFrame:
    """Replace ``line_id`` with each line's candidate ``flight_id`` and fingerprint.

    Duplicate lines within a file are counted and then expanded again, which avoids a sort.
    """
    return _expand_duplicates(
        lines.groupBy(lines.drop("line_id").columns)
        .count()
        .withColumns(_build_hash_columns())
    )


def compute_candidate_ids(lines: DataFrame) -> DataFrame:
    """Return only the ids and fingerprints that ``assign_ids`` would, without shuffling line text."""
    return _expand_duplicates(
        lines.withColumns(_build_hash_columns()).groupBy(*_build_hash_columns()).count()
    )


def compute_candidate_ids_by_line(lines: DataFrame) -> DataFrame:
    """Like ``compute_candidate_ids``, but keep ``line_id`` and number duplicates in its order."""
    hashed_df = lines.withColumns(_build_hash_columns()).select(
        "line_id", *_build_hash_columns()
    )
    return _add_id_columns(
        with_row_numbers(hashed_df, ["_high", "_low"], [asc("line_id")], "repeat")
    )


def resolve_id_collisions(
    lines: DataFrame, existing_ids_df: DataFrame | None = None
) -> DataFrame | None:
    """Return the rehash ``attempt`` that yields an unused id for each line that needs reassigning.

    Return None if no line does, which takes one pass over the ids. ``existing_ids_df`` holds the
    ids already assigned, each with its line's fingerprint or null. The probe sequence is
    deterministic, so a re-ingested line resolves to its existing id.
    """
    candidates_df = lines.select(KEY_COLUMN, PROOF)
    reassignments_df = None
    while True:
        proposed_df = _join_attempts(candidates_df, reassignments_df).withColumn(
            "wanted", _get_id_for_attempt(col("attempt"))
        )
        claims_df = proposed_df.select("wanted", PROOF, "attempt")
        if existing_ids_df is not None:
            priority = when(isnull(PROOF), _TAKEN).otherwise(_STORED)
            existing_claims_df = existing_ids_df.select(
                col(KEY_COLUMN).alias("wanted"), PROOF, priority
            )
            claims_df = claims_df.union(
                existing_claims_df.join(proposed_df, "wanted", "left_semi")
            )
        has_collision = (F.min(PROOF) < F.max(PROOF)) | (F.count(PROOF) < F.count("*"))
        collisions_df = (
            claims_df.groupBy("wanted")
            .agg(has_collision.alias("contested"))
            .filter("contested")
        )
        if collisions_df.isEmpty():
            return reassignments_df
        winner = F.min(struct("attempt", PROOF))[PROOF].alias("winner")
        winners_df = (
            claims_df.join(collisions_df, "wanted").groupBy("wanted").agg(winner)
        )
        displaced_df = proposed_df.join(winners_df, "wanted").filter(
            ~col(PROOF).eqNullSafe(col("winner"))
        )
        retries_df = checkpoint(
            displaced_df.select(
                KEY_COLUMN, PROOF, (col("attempt") + 1).alias("attempt")
            )
        )
        if retries_df.isEmpty():
            return reassignments_df
        attempts_df = (
            retries_df
            if reassignments_df is None
            else retries_df.union(reassignments_df)
        )
        reassignments_df = checkpoint(
            attempts_df.groupBy(KEY_COLUMN, PROOF).agg(
                F.max("attempt").alias("attempt")
            )
        )


def apply_id_reassignments(
    lines: DataFrame, reassignments_df: DataFrame | None
) -> DataFrame:
    """Apply the result of ``resolve_id_collisions``, keeping each replaced id in ``MOVED_FROM``."""
    attempt = col("attempt")
    updates = {
        KEY_COLUMN: _get_id_for_attempt(attempt),
        MOVED_FROM: when(attempt > 0, col(KEY_COLUMN)),
    }
    reassigned_df = _join_attempts(lines, reassignments_df).withColumns(updates)
    return reassigned_df.select(*dict.fromkeys([*lines.columns, MOVED_FROM]))


def _build_hash_columns() -> dict[str, Column]:
    return {
        "_high": xxhash64("file_name", "line"),
        "_low": xxhash64(lit(PROOF), "file_name", "line"),
        "_bucket": percent_bucket(col("line"), SEED),
    }


def _expand_duplicates(counts_df: DataFrame) -> DataFrame:
    count = col("count")
    chunk_start = col("first")
    chunk_starts = explode(sequence(lit(0), count - 1, lit(_REPEATS_PER_ARRAY)))
    duplicate_indices = explode(
        sequence(chunk_start, least(chunk_start + _REPEATS_PER_ARRAY, count) - 1)
    )
    numbered_df = counts_df.withColumn("first", chunk_starts).withColumn(
        "repeat", duplicate_indices
    )
    return _add_id_columns(numbered_df).drop("count", "first")


def _add_id_columns(numbered_df: DataFrame) -> DataFrame:
    id_hash, fingerprint = (
        xxhash64(name, col("repeat").cast("long")) for name in ("_high", "_low")
    )
    id_columns = {KEY_COLUMN: _encode_id(id_hash, col("_bucket")), PROOF: fingerprint}
    return numbered_df.withColumns(id_columns).drop("repeat", *_build_hash_columns())


def _encode_id(id_hash: Column, bucket: Column) -> Column:
    return shiftrightunsigned(id_hash, 64 - _HASH_BITS) * 100 + bucket


def _get_id_for_attempt(attempt: Column) -> Column:
    rehashed_id = _encode_id(xxhash64(KEY_COLUMN, PROOF, attempt), get_split_bucket())
    return when(attempt > 0, rehashed_id).otherwise(col(KEY_COLUMN))


def _join_attempts(lines: DataFrame, reassignments_df: DataFrame | None) -> DataFrame:
    if reassignments_df is None:
        return lines.withColumn("attempt", lit(0))
    return lookup_join(lines, reassignments_df, [KEY_COLUMN, PROOF], "left").fillna(
        0, ["attempt"]
    )
