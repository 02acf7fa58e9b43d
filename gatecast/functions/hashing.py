"""Deterministic pseudo-random values hashed from a row key, stable across retries and partitioning."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, md5, substring, xxhash64


def percent_bucket(key: Column, seed: int) -> Column:
    """Hash a key to a bucket from 0 to 99: the first 8 hex digits of MD5(``seed:key``), modulo 100.

    MD5 is available in every SQL engine, so other tools can reproduce a row's split assignment.
    """
    digest = md5(concat(lit(f"{seed}:"), key.cast("string")))
    return (conv(substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def random_bits(key: Column, seed: int) -> Column:
    """Hash a key to a value uniformly distributed over the full bigint range."""
    return xxhash64(lit(seed), key)
