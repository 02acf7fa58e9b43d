"""Detect the headers and quote usage of CSV files in a single scan."""

from collections.abc import Collection, Iterable
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, min_by, raise_error, trim, when

from gatecast.operators.frames import collect_bounded
from gatecast.sources.dialect import Dialect


class RejectedFilesError(ValueError):
    """Raised when the files at ``paths`` cannot be read safely, all for the same ``reason``."""

    def __init__(self, paths: Collection[str], reason: str):
        super().__init__(f"{min(paths)} {reason}.")
        self.paths, self.reason = paths, reason


class HeaderSummary(NamedTuple):
    """Summary of a file's lines that match ``header``, or of its other lines if that is None."""

    uri: str
    header: str | None
    first: int
    has_quote: bool
    spans_lines: bool


def inspect_headers(
    lines_df: DataFrame, dialect: Dialect, max_files: int
) -> list[HeaderSummary]:
    """Aggregate ``(uri, position, line)`` rows into header summaries. Blank files are omitted."""
    line = col("line")
    non_blank_df = lines_df.filter(trim("line") != "")
    agg_exprs = (
        F.min("position"),
        F.max(dialect.has_quote(line)),
        F.max(dialect.ends_in_quotes(line)),
    )
    if dialect.header_column is None:
        summary_df = non_blank_df.groupBy("uri").agg(
            min_by(line, "position"), *agg_exprs
        )
    else:
        summary_df = non_blank_df.groupBy(
            "uri", when(dialect.is_header(line), line)
        ).agg(*agg_exprs)
    table = collect_bounded(summary_df.toDF(*HeaderSummary._fields), 2 * max_files)
    return [HeaderSummary(**row) for row in table.sort_by("first").to_pylist()]


def resolve_file_headers(
    summaries: Iterable[HeaderSummary], dialect: Dialect
) -> dict[str, str]:
    """Map each file URI to its header, rejecting files with missing or conflicting headers.

    A repeated header is allowed, even if it is truncated or has extra fields.
    """
    headers = {}
    uris = set()
    conflicting_paths = set()
    for uri, header, *_ in summaries:
        uris.add(uri)
        if header is not None:
            first_header = headers.setdefault(uri, header)
            if not (first_header.startswith(header) or header.startswith(first_header)):
                conflicting_paths.add(unquote(uri))
    if conflicting_paths:
        raise RejectedFilesError(conflicting_paths, "has two different headers")
    if headerless_paths := set(map(unquote, uris - set(headers))):
        raise RejectedFilesError(
            headerless_paths, f"has no header with the column {dialect.header_column}"
        )
    return headers


def build_line_check(header: str, dialect: Dialect) -> Column:
    """Build a predicate that raises, naming the file, if a line would be silently misparsed."""
    line = col("line")

    def raise_file_error(reason: str) -> Column:
        return raise_error(concat("file_name", lit(f" {reason}")))

    check = when(
        dialect.ends_in_quotes(line),
        raise_file_error("has a line break in a quoted field"),
    )
    if dialect.header_column is not None:
        matches_header = line.startswith(header) | lit(header).startswith(line)
        is_unexpected_header = dialect.is_header(line) & ~matches_header
        check = check.when(
            is_unexpected_header, raise_file_error(f"has another header than {header}")
        )
    return check.otherwise(True)
