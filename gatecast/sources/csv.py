"""Readers for CSV files with headers, as exported by spreadsheets, databases and DataFrame libraries.

``read_csv`` loads such files into a typed DataFrame. ``CsvLines`` keeps each record's raw text
alongside its parsed fields, which is needed to track individual malformed records and to split rows
without an id reproducibly. Both resolve columns from each file's own header and support quoted
fields containing separators, doubled quotes and line breaks, even when a file is split across tasks.
"""

import re
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    avg,
    bit_and,
    bool_or,
    col,
    count_if,
    get,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    size,
    trim,
    url_decode,
    when,
    zip_with,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from gatecast.dictionary import FIELDS, CSV_HEADER, KEY_COLUMN, Field
from gatecast.functions.numbers import finite_or_null, parse_number
from gatecast.functions.types import (
    NUMERIC_TYPES_MASK,
    narrowest_type,
    parse_as,
    compatible_types_mask,
)
from gatecast.operators.frames import (
    collect_bounded,
    with_columns_no_pushdown,
    create_local_df,
    stack,
    fill_missing_summary_rows,
)
from gatecast.operators.joins import lookup_join
from gatecast.sources.dialect import Dialect
from gatecast.sources.headers import (
    HeaderSummary,
    RejectedFilesError,
    resolve_file_headers,
    inspect_headers,
    build_line_check,
)
from gatecast.sources.ids import assign_ids
from gatecast.sources.multiline import parse_multiline_records
from gatecast.sources.quoted import (
    INTEGER_BITS,
    UNREADABLE,
    WIDTH,
    get_value_column_name,
    extract_field_values,
)
from gatecast.sources.tables import (
    FILES_PER_BATCH,
    SCHEMAS,
    create_file_stream_reader,
    to_stream_path,
)
from gatecast.storage import files

DEFAULT_NULL_VALUE = "NA"

# Null markers commonly written by spreadsheets, databases and DataFrame libraries.
NULL_MARKERS = (
    *("NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None"),
    *("NaN", "-NaN", "nan", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
)

# Default limit on the number of files and file splits whose names are held in memory. Spark keeps
# the same listing in memory for any table it reads.
MAX_FILES = 10_000_000

_URI = "_uri"
_LAYOUT = "_layout"
_SPLIT = "_fields"
_LOCAL_SCHEME_PATTERN = "^file:/+"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    null_value: str | Sequence[str] | None = None,
    sep: str = ",",
    quoting: bool = True,
    max_files: int = MAX_FILES,
) -> DataFrame:
    """Read CSV files that each start with a header, skipping blank lines and repeated headers.

    ``schema`` sets column names and types by position. Without it, types are inferred in an extra
    pass. Empty fields and fields matching ``null_value`` (one marker or several, such as
    ``NULL_MARKERS``) are read as null; an undeclared ``NA`` makes its column a string column. Short
    records are padded with nulls and extra fields are ignored. A file that ends inside a quoted
    field is rejected with an error naming the file.
    """
    dialect = Dialect(sep, quoting, header_column=None)
    csv_lines = CsvLines.open(spark, path, dialect=dialect, max_files=max_files)
    null_markers = [null_value] if isinstance(null_value, str) else null_value or ()
    if schema is None:
        return csv_lines.table(csv_lines.column_types(null_markers), null_markers)
    parsed_schema = StructType.fromDDL(schema)
    names = [
        *csv_lines.columns,
        *(f"_c{i}" for i in range(len(csv_lines.columns), len(parsed_schema))),
    ]
    types = {
        name: field.dataType.simpleString() for name, field in zip(names, parsed_schema)
    }
    return csv_lines.table(types, null_markers).toDF(*parsed_schema.names)


def stream_file_names(
    spark: SparkSession,
    path: str,
    root: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream each new file's ``file_name``, as in ``CsvLines.open``, without opening the file."""
    reader = create_file_stream_reader(spark, files_per_batch).format("binaryFile")
    reader = reader.schema(
        "path string, modificationTime timestamp, length long, content binary"
    )
    files_df = reader.load(to_stream_path(spark, path), recursiveFileLookup=True)
    return files_df.select(
        *_build_file_columns(col("_metadata.file_path"), _get_root_prefix(spark, root))
    ).drop(_URI)


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename columns from their CSV headers to the names that the rest of the library uses."""
    return df.withColumnsRenamed({field.header: field.name for field in FIELDS})


class _HeaderLayout(NamedTuple):
    """A header line, its column names, and the paths of the files that use it."""

    header: str
    columns: list[str]
    paths: list[str]


class _CsvContents(NamedTuple):
    """Header layouts, records tagged with their layout, and whether any record contains a quote."""

    layouts: list[_HeaderLayout]
    lines: DataFrame
    quoted: bool


@dataclass(frozen=True)
class CsvLines:
    """Raw CSV lines, as rows with ``file_name`` and ``line`` columns.

    All methods treat a multiline record as a single line. ``header`` is None when each file has its
    own header. ``listed`` (the file listing) and ``rejoin`` (the multiline record reader) are None
    for archives and streams. A file's full path is ``prefix`` followed by its name.
    """

    lines: DataFrame
    header: str | None = None
    dialect: Dialect = Dialect()
    max_files: int = MAX_FILES
    listed: frozenset[str] | None = None
    rejoin: Callable[[Collection[str]], DataFrame] | None = None
    prefix: str = ""

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str,
        root: str | None = None,
        header: str | None = None,
        dialect: Dialect = Dialect(),
        max_files: int = MAX_FILES,
    ) -> "CsvLines":
        """Read CSV files recursively from ``path``, or an archive if it ends in ``.parquet``.

        File names are full paths, or relative to ``root`` if given. A file with records but no
        header is rejected unless ``header`` supplies one for all files. Archives are tables of raw
        lines in the standard column order, where every comma is a separator.
        """
        if _is_parquet_path(path):
            return replace(cls._of_archive(spark.read, path), max_files=max_files)
        text_df = spark.read.text(path, recursiveFileLookup=True)
        prefix = _get_root_prefix(spark, root)
        file_names = frozenset(
            _uri_to_path(uri).removeprefix(prefix) for uri in text_df.inputFiles()
        )

        def read_multiline_records(uris: Collection[str]) -> DataFrame:
            raw_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
            selected_df = raw_df.filter(col("_metadata.file_path").isin(*uris))
            records_df = parse_multiline_records(selected_df, dialect, max_files)
            return records_df.select(
                *_build_file_columns(col("uri"), prefix),
                *records_df.drop("uri").columns,
            )

        return cls(
            _select_lines_with_file_name(text_df, prefix),
            header,
            dialect,
            max_files,
            file_names,
            read_multiline_records,
            prefix,
        )

    @classmethod
    def watch(
        cls,
        spark: SparkSession,
        path: str,
        header: str = CSV_HEADER,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> "CsvLines":
        """Stream new CSV files with the given ``header``, or new part files of an archive.

        Streams are read in a single pass, so a multiline record raises an error naming its file.
        Use ``streaming.ingest.IngestFiles`` for multiline records or varying headers.
        """
        reader = create_file_stream_reader(spark, files_per_batch)
        stream_path = to_stream_path(spark, path)
        if _is_parquet_path(path):
            return cls._of_archive(reader, stream_path)
        return cls(
            _select_lines_with_file_name(
                reader.text(stream_path), _get_root_prefix(spark, path)
            ).drop(_URI),
            header,
        )

    @classmethod
    def _of_archive(
        cls, reader: DataFrameReader | DataStreamReader, path: str
    ) -> "CsvLines":
        lines_df = reader.schema(SCHEMAS["flight_lines"]).parquet(path)
        return cls(
            lines_df.drop("line_no"),
            CSV_HEADER,
            Dialect(quoting=False, header_column=None),
        )

    @property
    def columns(self) -> list[str]:
        """The distinct column names across all headers, in order of first appearance."""
        return list(
            dict.fromkeys(
                c for layout in self._contents.layouts for c in layout.columns
            )
        )

    def file_names(self) -> frozenset[str]:
        """Return all file names, including those of empty files. Only archives require a scan."""
        if self.listed is not None:
            return self.listed
        names = collect_bounded(
            self.lines.select("file_name").distinct(), self.max_files
        )
        return frozenset(names["file_name"].to_pylist())

    def of_files(self, file_names: Collection[str]) -> "CsvLines":
        """Filter to the given files. Other files are pruned without being opened."""
        selected_names = (
            None if self.listed is None else self.listed.intersection(file_names)
        )
        if selected_names and selected_names == self.listed:
            return replace(self)
        return replace(
            self,
            lines=self.lines.filter(col("file_name").isin(*file_names)),
            listed=selected_names,
        )

    def require(self, field_names: Sequence[str]) -> "CsvLines":
        """Fail fast with an error naming the file if a header is missing a required field."""
        required_columns = [
            field.header for field in FIELDS if field.name in field_names
        ]
        for layout in self._contents.layouts:
            missing_columns = [
                header for header in required_columns if header not in layout.columns
            ]
            if missing_columns:
                raise RejectedFilesError(
                    layout.paths, f"has no column {', '.join(missing_columns)}"
                )
        return self

    def without_refused(
        self, field_names: Sequence[str]
    ) -> tuple["CsvLines", dict[str, str]]:
        """Return the files that pass ``require``, and rejection reasons by file name for the rest.

        Files with the same error are excluded together, so each kind of error costs only one scan.
        """
        try:
            return self.require(field_names), {}
        except RejectedFilesError as error:
            paths = (re.sub(_LOCAL_SCHEME_PATTERN, "/", path) for path in error.paths)
            reasons = {path.removeprefix(self.prefix): error.reason for path in paths}
            if reasons.keys().isdisjoint(self.listed or ()):
                raise
        accepted, other_reasons = self.of_files(
            self.listed.difference(reasons)
        ).without_refused(field_names)
        return accepted, reasons | other_reasons

    def records(self) -> DataFrame:
        """Return data lines with a ``line_id``, dropping blank lines and headers at any position."""
        return self._contents.lines.filter(self._is_record())

    def table(
        self, types: Mapping[str, str], null_markers: Sequence[str] = ()
    ) -> DataFrame:
        """Parse records into the given columns and types. Missing or unparseable values are null."""
        if self._in_batches:
            parsed_df = self._batch_values(self.records(), [], types, null_markers)
            values = {c: col(get_value_column_name(i)) for i, c in enumerate(types)}
            values |= {
                c: parse_as(values[c], t)
                for c, t in types.items()
                if t not in INTEGER_BITS
            }
            return parsed_df.select(*(value.alias(c) for c, value in values.items()))
        values = (
            _parse_value(self._text_of(c), t, null_markers).alias(c)
            for c, t in types.items()
        )
        return self._split(self.records()).select(*values)

    def flight_table(self, null_markers: Sequence[str] = NULL_MARKERS) -> DataFrame:
        """Return ids and flight fields with standard names and types, and other columns as strings."""
        known_types = {KEY_COLUMN: "bigint"} | {
            field.header: field.type for field in FIELDS
        }
        types = {column: known_types.get(column, "string") for column in self.columns}
        return normalize_column_names(self.table(types, null_markers))

    def column_types(self, null_markers: Sequence[str] = ()) -> dict[str, str]:
        """Infer the narrowest type that fits each column. Empty columns default to string."""
        types_df = self._fitting_types(null_markers).select(
            "column_name", narrowest_type(col("fitting"))
        )
        types_by_index = dict(types_df.collect())
        return {
            name: types_by_index.get(i, "string") for i, name in enumerate(self.columns)
        }

    def text(self, null_markers: Sequence[str] = ()) -> DataFrame:
        """Parse records into string fields, which are null if absent, empty or in ``null_markers``.

        Includes ``flight_id`` if the files have that column. Quotes are stripped per column so that
        Spark's column pruning skips the work for unused columns.
        """
        fields = {
            field.name: text
            for field, text in self._fields((Field(KEY_COLUMN, KEY_COLUMN), *FIELDS))
        }
        df = self._split(self.records(), keep_quotes=True).withColumns(fields)
        if self._contents.quoted:
            df = df.withColumns(
                {name: self.dialect.unquoted(col(name)) for name in fields}
            )
        cleaned_columns = {
            name: when(~col(name).isin("", *null_markers), col(name)) for name in fields
        }
        return df.withColumns(cleaned_columns).drop(_SPLIT, _LAYOUT)

    def typed(
        self, null_markers: Sequence[str] = (DEFAULT_NULL_VALUE,), ids: bool = False
    ) -> DataFrame:
        """Parse records into typed fields. Missing or unparseable values are null.

        With ``ids``, add the id and fingerprint from ``ids.assign_ids``, at the cost of one shuffle.
        """
        records_df = assign_ids(self.records()) if ids else self.records()
        return (
            self._split(records_df)
            .withColumns(self._typed(null_markers))
            .drop(_SPLIT, _LAYOUT)
        )

    def checked(self, null_markers: Sequence[str] = (DEFAULT_NULL_VALUE,)) -> DataFrame:
        """Validate each line and return it with its ``flight_id``, typed fields and ``verdict``.

        The verdict is the first match among ``skipped`` (not a record), ``bad_shape`` (wrong field
        count), ``bad_number`` (an unparseable integer) and ``loaded``.
        """
        expected_field_count = self._by_layout(
            [len(layout.columns) for layout in self._contents.layouts]
        )
        verdict = (
            when(~self._is_record(), "skipped")
            .when(col(WIDTH) != expected_field_count, "bad_shape")
            .when(col(UNREADABLE), "bad_number")
            .otherwise("loaded")
        )
        typed_df = self._with_fields(assign_ids(self._contents.lines), null_markers)
        return typed_df.withColumn("verdict", verdict).drop(WIDTH, UNREADABLE, _LAYOUT)

    def infer_types(self) -> DataFrame:
        """Infer the narrowest numeric type that fits each column, falling back to string.

        ``type_as_read`` treats ``NA`` as text, while ``type_with_na`` treats it as null.
        Empty columns default to string.
        """
        inferred_type = narrowest_type(col("fitting").bitwiseAND(NUMERIC_TYPES_MASK))
        position = array_position(lit(self.columns), col("column_name")).cast("int")
        return fill_missing_summary_rows(
            self._fitting_types([DEFAULT_NULL_VALUE]), "column_name", self.columns
        ).select(
            "column_name",
            position.alias("column_no"),
            when(col("marked"), "string")
            .otherwise(inferred_type)
            .alias("type_as_read"),
            inferred_type.alias("type_with_na"),
        )

    def count_values(self, null_markers: Sequence[str] = NULL_MARKERS) -> DataFrame:
        """Count the missing, numeric and other text values in each column.

        ``n_marked`` counts missing values that match a null marker. ``mean`` averages the numbers.
        """
        text, number = col("text"), col("number")
        is_missing = text.isNull() | text.isin("", *null_markers)
        counts = {
            "n_missing": count_if(is_missing),
            "n_marked": count_if(text.isin(*null_markers)),
            "n_number": F.count(number),
            "n_text": count_if(~is_missing & number.isNull()),
        }
        parsed_df = with_columns_no_pushdown(
            self._values(), {"number": when(~is_missing, parse_number(text))}
        )
        by_column = parsed_df.withColumn("number", finite_or_null(number)).groupBy(
            "column_name"
        )
        agg_exprs = (count.alias(name) for name, count in counts.items())
        summary_df = by_column.agg(*agg_exprs, avg(number).alias("mean"))
        return fill_missing_summary_rows(
            summary_df, "column_name", self.columns, list(counts)
        )

    @cached_property
    def _contents(self) -> _CsvContents:
        lines_df, dialect, summaries = self.lines, self.dialect, []
        if self.listed is not None:
            lines_df, summaries = self._inspected()
            lines_df = lines_df.select(
                monotonically_increasing_id().alias("line_id"), "*"
            )
        has_quotes = any(s.has_quote for s in summaries) or (
            lines_df.isStreaming and dialect.quoting
        )
        if self.header is not None:
            layout = _HeaderLayout(
                self.header, dialect.names(self.header), ["The header"]
            )
            validated_df = lines_df.filter(build_line_check(self.header, dialect))
            return _CsvContents([layout], validated_df.drop(_URI), has_quotes)

        headers = resolve_file_headers(summaries, dialect)
        paths_by_header = {}
        for uri, header in headers.items():
            paths_by_header.setdefault(header, []).append(_uri_to_path(uri))
        header_groups = sorted(paths_by_header.items()) or [
            (CSV_HEADER if dialect.header_column else "", [""])
        ]
        layouts = [
            _HeaderLayout(header, dialect.names(header), paths)
            for header, paths in header_groups
        ]
        if len(layouts) > 1:
            layout_indices = {layout.header: i for i, layout in enumerate(layouts)}
            rows = ((uri, layout_indices[header]) for uri, header in headers.items())
            lookup_df = create_local_df(
                lines_df.sparkSession, rows, f"{_URI} string, {_LAYOUT} int"
            )
            lines_df = lookup_join(lines_df, lookup_df, [_URI], "left").fillna(
                0, [_LAYOUT]
            )
        return _CsvContents(layouts, lines_df.drop(_URI), has_quotes)

    def _inspected(self) -> tuple[DataFrame, list[HeaderSummary]]:
        """Return complete records and header summaries. Only multiline files are read again."""

        def summarize_headers(
            lines_df: DataFrame, position: Column | str
        ) -> list[HeaderSummary]:
            positioned_df = lines_df.select(_URI, position, "line").toDF(
                "uri", "position", "line"
            )
            return inspect_headers(positioned_df, self.dialect, self.max_files)

        summaries = summarize_headers(self.lines, monotonically_increasing_id())
        if not (
            multiline_uris := {
                summary.uri for summary in summaries if summary.spans_lines
            }
        ):
            return self.lines, summaries
        multiline_df = self.rejoin(multiline_uris)
        single_line_df = self.lines.filter(~col(_URI).isin(*multiline_uris))
        # In multiline files, a line that looks like a header may be part of a quoted field.
        summaries = [
            s._replace(header=None) if s.uri in multiline_uris else s for s in summaries
        ]
        summaries += summarize_headers(multiline_df.filter("may_be_header"), "position")
        return (
            single_line_df.unionByName(multiline_df.drop("position", "may_be_header")),
            summaries,
        )

    def _by_layout(self, values: Sequence) -> Column:
        return lit(values[0]) if len(values) == 1 else get(lit(list(values)), _LAYOUT)

    def _is_record(self) -> Column:
        header = self._by_layout([layout.header for layout in self._contents.layouts])
        return (col("line") != header) & (trim("line") != "")

    def _split(self, lines_df: DataFrame, keep_quotes: bool = False) -> DataFrame:
        """Add an array of each line's fields. Input without quotes runs entirely in generated code."""
        line = col("line")
        dialect = self.dialect
        has_quotes = self._contents.quoted
        fields = (
            dialect.fields(line, keep_quotes)
            if has_quotes
            else dialect.plain_fields(line)
        )
        return with_columns_no_pushdown(lines_df, {_SPLIT: fields})

    @property
    def _in_batches(self) -> bool:
        """Whether to parse records in Arrow batches, which is only faster if they contain quotes."""
        return (
            self._contents.quoted
            and self.dialect.sep.isascii()
            and not self.lines.isStreaming
        )

    def _batch_values(
        self,
        lines_df: DataFrame,
        passthrough_columns: list[str],
        types: Mapping[str, str],
        null_markers: Sequence[str],
    ) -> DataFrame:
        """Parse fields with ``quoted.extract_field_values``. Non-integer fields remain strings."""
        field_specs = [
            (self._places(c), t if t in INTEGER_BITS else "string")
            for c, t in types.items()
        ]
        layout_index = self._by_layout(range(len(self._contents.layouts)))
        return extract_field_values(
            lines_df,
            passthrough_columns,
            self.dialect.sep,
            field_specs,
            layout_index,
            null_markers,
        )

    def _places(self, column: str) -> list[int]:
        headers = (layout.columns for layout in self._contents.layouts)
        return [header.index(column) if column in header else -1 for header in headers]

    def _text_of(self, column: str) -> Column:
        """Return a column's text from the field array, or null if the line or its header lacks it."""
        return get(_SPLIT, self._by_layout(self._places(column)))

    def _fields(self, fields: Sequence[Field]) -> list[tuple[Field, Column]]:
        available_columns = set(self.columns)
        return [
            (field, self._text_of(field.header))
            for field in fields
            if field.header in available_columns
        ]

    def _values(self) -> DataFrame:
        """Unpivot records to one ``text`` value per row, with the column index in ``column_name``."""
        unpivot_expr = stack(map(self._text_of, self.columns), "column_name", "text")
        return self._split(self.records()).select(unpivot_expr)

    def _fitting_types(self, null_markers: Sequence[str]) -> DataFrame:
        """Return each column's compatible type mask (``fitting``) and null marker flag (``marked``)."""
        text = col("text")
        is_null_marker = col("text").isin(list(null_markers))
        type_mask = bit_and(
            when((text != "") & ~is_null_marker, compatible_types_mask(text))
        )
        by_column = self._values().groupBy("column_name")
        return by_column.agg(
            type_mask.alias("fitting"), bool_or(is_null_marker).alias("marked")
        )

    def _with_fields(
        self, lines_df: DataFrame, null_markers: Sequence[str]
    ) -> DataFrame:
        """Add typed fields, the field count (``WIDTH``) and an invalid integer flag (``UNREADABLE``)."""
        fields = self._fields(FIELDS)
        if self._in_batches:
            types = {field.header: field.type for field, _ in fields}
            renames = {
                get_value_column_name(i): field.name
                for i, (field, _) in enumerate(fields)
            }
            parsed_df = self._batch_values(
                lines_df, lines_df.columns, types, null_markers
            )
            return parsed_df.withColumnsRenamed(renames)
        # A loop over arrays keeps the generated code short enough for the JVM to compile it.
        int_fields = [(col(f.name), text) for f, text in fields if f.type == "int"]
        parse_failures = zip_with(
            *(array(*columns) for columns in zip(*int_fields, strict=True)),
            lambda number, text: number.isNull() & ~text.isin("", *null_markers),
        )
        validation_columns = {
            WIDTH: size(_SPLIT),
            UNREADABLE: array_contains(parse_failures, True),
        }
        return (
            self._split(lines_df)
            .withColumns(self._typed(null_markers))
            .withColumns(validation_columns)
            .drop(_SPLIT)
        )

    def _typed(self, null_markers: Sequence[str]) -> dict[str, Column]:
        return {
            f.name: _parse_value(text, f.type, null_markers)
            for f, text in self._fields(FIELDS)
        }


def _parse_value(text: Column, data_type: str, null_markers: Sequence[str]) -> Column:
    # Markers without digits never parse as integers, and checking them doubles the generated code.
    if data_type in ("int", "bigint") and not re.search("[0-9]", "".join(null_markers)):
        return parse_as(text, data_type)
    return when(~text.isin("", *null_markers), parse_as(text, data_type))


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _uri_to_path(uri: str) -> str:
    return re.sub(_LOCAL_SCHEME_PATTERN, "/", unquote(uri))


def _get_root_prefix(spark: SparkSession, root: str | None) -> str:
    if root is None:
        return ""
    return (
        re.sub(_LOCAL_SCHEME_PATTERN, "/", files.qualify_path(spark, root)).rstrip("/")
        + "/"
    )


def _select_lines_with_file_name(text_df: DataFrame, prefix: str) -> DataFrame:
    return text_df.select(
        *_build_file_columns(col("_metadata.file_path"), prefix),
        text_df.value.alias("line"),
    )


def _build_file_columns(uri: Column, prefix: str) -> tuple[Column, Column]:
    # Spark URL-encodes the path but leaves plus signs literal, so escape them before decoding.
    path = url_decode(F.replace(uri, lit("+"), lit("%2B")))
    name = regexp_replace(
        regexp_replace(path, _LOCAL_SCHEME_PATTERN, "/"), rf"^\Q{prefix}\E", ""
    )
    return uri.alias(_URI), name.alias("file_name")
