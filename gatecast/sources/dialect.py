"""Column expressions for splitting CSV text into fields.

A quote opens a quoted field only at the start of a field. The field then extends across separators
and line breaks to the next quote that is not doubled, and backslash is not an escape character
(RFC 4180). Text after the closing quote is preserved, matching pandas and Python's ``csv``.
"""

import csv
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    flatten,
    length,
    lit,
    locate,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'
_QUOTE = '"'


@dataclass(frozen=True)
class Dialect:
    """CSV parsing options. Without ``quoting``, quotes are literal and every ``sep`` ends a field.

    A file's header is its first record with a field equal to ``header_column``, or its first
    non-blank record if ``header_column`` is None.
    """

    sep: str = ","
    quoting: bool = True
    header_column: str | None = "ArrDelay"

    def __post_init__(self):
        if len(self.sep) != 1 or self.sep in '"\r\n':
            raise ValueError(f"{self.sep!r} cannot separate fields.")

    def names(self, header: str) -> list[str]:
        """Parse a header into column names, making empty or duplicate names unique by index."""
        quoting = csv.QUOTE_MINIMAL if self.quoting else csv.QUOTE_NONE
        raw_names = next(csv.reader([header], delimiter=self.sep, quoting=quoting))
        return [
            name if name and name not in raw_names[:i] else f"{name or '_c'}{i}"
            for i, name in enumerate(raw_names)
        ]

    def has_quote(self, line: Column) -> Column:
        return line.contains(_QUOTE) if self.quoting else lit(False)

    def ends_in_quotes(self, line: Column, starts_in_quotes: bool = False) -> Column:
        """Check whether a line ends inside a quoted field, so its record continues on the next."""
        text = concat(lit(_QUOTE), line) if starts_in_quotes else line
        closed_field_pattern = f'(?<![^{self._sep}])"{_QUOTED_TEXT_PATTERN}"'
        has_open_quote = text.rlike(
            rf'\A(?:[^"]++|{closed_field_pattern}|(?<=[^{self._sep}])")*+"'
        )
        return when(self.has_quote(line), has_open_quote).otherwise(starts_in_quotes)

    def is_header(self, record: Column) -> Column:
        """Check whether an entire field equals ``header_column``, ignoring substring matches."""
        name_pattern = rf'(?:\Q{self.header_column}\E|"\Q{self.header_column}\E")(?:{self._sep}|\z)'
        has_field = record.rlike(
            rf"\A(?:(?!{name_pattern}){self._field}{self._sep})*+{name_pattern}"
        )
        return record.contains(self.header_column) & has_field

    def plain_fields(self, record: Column) -> Column:
        """Split a record that contains no quotes into fields."""
        return split(record, "," if self.sep == "," else self._sep)

    def fields(self, record: Column, keep_quotes: bool = False) -> Column:
        """Split a complete record into fields, stripping quotes unless ``keep_quotes`` is set.

        Only quoted fields are matched individually, and with ``keep_quotes`` only those containing
        a separator. Each run of other fields is split like an unquoted record.
        """
        sep = self._sep
        terminated_record = concat(record, lit(self.sep))
        # Pattern for the start of a quoted field that must be matched individually.
        quoted_start = (
            f'"(?<![^{sep}]")[^"{sep}]*+(?:""[^"{sep}]*+)*+{sep}'
            if keep_quotes
            else _QUOTE
        )

        def split_segment(segment: Column) -> Column:
            is_quoted_field = (
                segment.rlike(rf"\A{quoted_start}")
                if keep_quotes
                else segment.startswith(_QUOTE)
            )
            field = segment if keep_quotes else self.unquoted(segment)
            return when(is_quoted_field, array(field)).otherwise(
                self.plain_fields(segment)
            )

        plain_pattern = (
            rf"(?!{quoted_start})(?:[^{sep}]++|{sep}(?!{quoted_start}|\z))*+"
        )
        segment_pattern = (
            rf'\G({plain_pattern}|"{_QUOTED_TEXT_PATTERN}"[^{sep}]*+){sep}'
        )
        segments = regexp_extract_all(terminated_record, lit(segment_pattern), 1)
        parsed_fields = flatten(
            transform(segments, lambda segment: split_segment(segment))
        )
        needs_quote_parsing = self.has_quote(record)
        if keep_quotes:
            needs_quote_parsing &= record.rlike(quoted_start)
        return when(needs_quote_parsing, parsed_fields).otherwise(
            self.plain_fields(record)
        )

    def unquoted(self, field: Column) -> Column:
        """Strip the enclosing quotes and unescape doubled quotes if the field is quoted."""
        pattern = f'(?s)"({_QUOTED_TEXT_PATTERN})"(.*)'
        quoted_text, trailing_text = (
            regexp_extract(field, pattern, group) for group in (1, 2)
        )
        has_only_outer_quotes = locate(_QUOTE, field, 2) == length(field)
        text = when(
            has_only_outer_quotes, substring(field, 2, length(field) - 2)
        ).otherwise(concat(replace(quoted_text, lit('""'), lit(_QUOTE)), trailing_text))
        return when(field.startswith(_QUOTE), text).otherwise(field)

    @property
    def _sep(self) -> str:
        return rf"\x{{{ord(self.sep):x}}}"

    @property
    def _field(self) -> str:
        return (
            f'(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))' * self.quoting + f"[^{self._sep}]*+"
        )
