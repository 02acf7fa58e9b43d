"""Skew-tolerant joins and deduplication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    max_by,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from gatecast.operators.frames import all_of
from gatecast.storage.shared import checkpoint

BROADCAST_THRESHOLD_BYTES = 64 << 20
HOT_KEYS = 4096
STREAM_SALT_BUCKETS = 16


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with unique keys; ``how`` is inner, left, semi or anti.

    If the table's estimated size is within ``broadcast_bytes``, it is broadcast to avoid shuffling
    ``rows``. Otherwise only its entries for the ``HOT_KEYS`` most frequent keys are broadcast. Each
    remaining key has at most ``1 / HOT_KEYS`` of the rows, so the rest shuffles without skew. Key
    frequencies are unknown for a stream, so its keys are salted and the table is replicated across
    ``STREAM_SALT_BUCKETS`` buckets.
    """
    on = list(on)
    table = table if table.isLocal() else checkpoint(table)
    if _estimate_size_bytes(table) <= broadcast_bytes:
        return rows.join(broadcast(table), on, how)
    if rows.isStreaming:
        salted_df = rows.withColumn(
            "_salt", pmod(xxhash64(*rows.columns), lit(STREAM_SALT_BUCKETS))
        )
        replicated_df = table.withColumn(
            "_salt", explode(lit(list(range(STREAM_SALT_BUCKETS))))
        )
        return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")
    key_counts = rows.groupBy(on).agg(count("*").alias("_n")).orderBy(desc("_n"), *on)
    hot_keys = broadcast(checkpoint(key_counts.limit(HOT_KEYS).select(on)))
    hot_lookup = broadcast(table.join(hot_keys, on, "left_semi"))
    hot_rows = join_null_safe(rows, hot_keys, on, "left_semi").join(hot_lookup, on, how)
    other_rows = join_null_safe(rows, hot_keys, on, "left_anti").join(table, on, how)
    return hot_rows.unionByName(other_rows)


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, keeping only the left side's join key columns."""
    right_aliases = {name: f"_right_{name}" for name in on}
    condition = all_of(
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def get_latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the greatest ``order`` values.

    Partial aggregation removes duplicates within each task before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in key]
    latest_df = rows.groupBy(*key).agg(
        max_by(struct(*value_cols), struct(*order)).alias("_latest")
    )
    return latest_df.select(*key, "_latest.*").select(rows.columns)


def _estimate_size_bytes(table: DataFrame) -> int:
    """Estimate the table size as 16 bytes per value plus the byte length of all strings."""
    string_cols = [name for name, data_type in table.dtypes if data_type == "string"]
    lengths = (coalesce(octet_length(name), lit(0)) for name in string_cols)
    row_bytes = sum(lengths, lit(16 * len(table.columns)))
    return table.agg(F.sum(row_bytes)).first()[0] or 0
