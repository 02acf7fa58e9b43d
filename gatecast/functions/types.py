"""Type inference over all values of a string column, and casts that never raise."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from gatecast.functions.numbers import parse_integer, parse_number

# Supported types in order of preference. A set of types is a bitmask with one bit per type.
INFERABLE_TYPES = ("int", "bigint", "double", "boolean", "date", "timestamp")
NUMERIC_TYPES_MASK = 0b111

_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def compatible_types_mask(text: Column) -> Column:
    """Return a bitmask of the ``INFERABLE_TYPES`` that can represent a string value.

    As in Spark's reader, a space-padded number is a double. Aggregating the masks with ``bit_and``
    gives the types compatible with every value in a column.
    """

    def to_mask(*type_names: str) -> int:
        return sum(1 << INFERABLE_TYPES.index(name) for name in type_names)

    def parses_as(data_type: str, matches_format: Column) -> Column:
        return when(matches_format, parse_as(text, data_type)).isNotNull()

    is_unpadded = ~text.contains(" ")
    return (
        when(parses_as("int", is_unpadded), to_mask("int", "bigint", "double"))
        .when(parses_as("bigint", is_unpadded), to_mask("bigint", "double"))
        .when(parse_number(text).isNotNull(), to_mask("double"))
        .when(text.rlike(r"(?i)^(true|false)\z"), to_mask("boolean"))
        .when(
            parses_as("date", text.rlike(rf"{_DATE_PATTERN}\z")),
            to_mask("date", "timestamp"),
        )
        .when(
            parses_as("timestamp", text.rlike(f"{_DATE_PATTERN}[T ][0-9]")),
            to_mask("timestamp"),
        )
        .otherwise(0)
    )


def narrowest_type(type_mask: Column) -> Column:
    """Return the name of the preferred type in a bitmask, or ``string`` if the mask is 0 or null."""
    type_names = (
        when(type_mask.bitwiseAND(1 << bit) > 0, name)
        for bit, name in enumerate(INFERABLE_TYPES)
    )
    return coalesce(*type_names, lit("string"))


def parse_as(text: Column, data_type: str) -> Column:
    """Parse a string as the given Spark type; null if invalid."""
    if data_type in ("int", "bigint"):
        return parse_integer(text, data_type)
    return parse_number(text) if data_type == "double" else text.try_cast(data_type)
