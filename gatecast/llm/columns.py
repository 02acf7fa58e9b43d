"""Text and array column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    concat_ws,
    get,
    greatest,
    least,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\x0b\x0c\r"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once regardless of how ``func`` uses it.

    Spark would otherwise re-evaluate it at every reference, and per element inside a lambda.
    """
    return transform(F.array(value), lambda x: func(x))[0]


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Tokenize the text on ASCII whitespace."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def has_word(text: Column) -> Column:
    return text.rlike(r"[^\x20\x09-\x0D]")


def index_range(count: Column) -> Column:
    """Return the integers 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(F.array())


def shingle(tokens: Column, start: Column, width: int) -> Column:
    """Join up to ``width`` tokens with spaces, beginning at index ``start``."""
    return concat_ws(" ", *(get(tokens, start + offset) for offset in range(width)))


def shingle_hashes(text: Column | str, width: int) -> Column:
    """Return the XXH64 hash (seed 42) of each ``width``-word shingle, in order, with duplicates.

    A text with fewer than ``width`` words yields one shingle, and a text without words yields none.
    """
    if width < 1:
        raise ValueError("A shingle needs at least one word.")

    def hash_shingles(tokens: Column) -> Column:
        n_shingles = greatest(size(tokens) - (width - 1), least(size(tokens), lit(1)))
        return transform(
            index_range(n_shingles),
            lambda start: xxhash64(shingle(tokens, start, width)),
        )

    return bind_once(words(text), hash_shingles)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with the associative function ``combine``.

    Each round doubles the stride (a Hillis-Steele scan), for O(n log n) work in total. Appending
    to an array in a fold would be O(n^2).
    """

    def scan_round(totals: Column, round_number: Column) -> Column:
        stride = F.pow(2, round_number).cast("int")
        return transform(
            totals,
            lambda total, i: when(
                i >= stride, combine(totals[i - stride], total)
            ).otherwise(total),
        )

    def scan(array: Column) -> Column:
        n_rounds = ceil(log2(greatest(size(array), lit(1)))).cast("int")
        nullable_array = transform(array, lambda value: when(value.isNotNull(), value))
        return aggregate(index_range(n_rounds), nullable_array, scan_round)

    return bind_once(values, scan)
