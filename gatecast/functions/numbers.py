"""Numeric parsing and binning expressions that never raise, regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, try_multiply, when

# Validate with a regex before casting: Spark's casts also accept forms such as `7d` and `0x1p3`,
# and reject the very common `NA` by throwing an exception, which is slow.
_INTEGER_PATTERN = r"^ *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = r"([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?"
_NUMBER_PATTERN = rf"^ *+([+-]?({_DECIMAL_PATTERN}|Infinity)|NaN) *+\z"


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse an optionally signed integer, ignoring surrounding spaces; null if invalid or on overflow."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_number(text: Column) -> Column:
    """Parse a decimal, ``NaN`` or ``Infinity``, ignoring surrounding spaces; null if invalid."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def is_finite(number: Column) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    return F.abs(number.cast("double")) < float("inf")


def finite_or_null(number: Column) -> Column:
    """Cast to double, replacing NaN and infinities with null."""
    return when(is_finite(number), number.cast("double"))


def round_down(number: Column, step: int) -> Column:
    """Round down to the nearest multiple of ``step``, as a bigint."""
    return try_multiply(floor(number / step), lit(step))
