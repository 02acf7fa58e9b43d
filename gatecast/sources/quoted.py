"""Vectorized parsing of quoted CSV records into typed fields, following the ``Dialect`` rules.

Column expressions need one regular expression per quoted field and another per integer. This parser
finds the delimiters of a whole Arrow batch at once and parses each distinct string only once.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.types import StructType

from gatecast.session import register_pickle_by_value

register_pickle_by_value(__name__)

WIDTH, UNREADABLE = "_width", "_unreadable"

INTEGER_BITS = {"int": 32, "bigint": 64}
_QUOTE_BYTE = ord('"')
# This byte never occurs in valid UTF-8.
_SPLIT_SENTINEL = 0xFF


def get_value_column_name(position: int) -> str:
    return f"_value_{position}"


def extract_field_values(
    lines_df: DataFrame,
    passthrough_columns: Sequence[str],
    sep: str,
    field_specs: Sequence[tuple[Sequence[int], str]],
    layout: Column,
    null_values: Sequence[str],
) -> DataFrame:
    """Parse the complete records in ``line``, keeping ``passthrough_columns`` unchanged.

    Each entry in ``field_specs`` produces one column. It gives the field's position in each
    ``layout`` (-1 if absent) and its type, either an integer type or string. ``WIDTH`` holds the
    record's field count, and ``UNREADABLE`` flags records with an integer that failed to parse.
    """
    null_markers = ["", *null_values]

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            *passthrough, records, layouts = batch.columns
            fields = split_records(records, sep)
            layouts = layouts.to_numpy()
            starts = fields.offsets.to_numpy()[:-1]
            widths = np.diff(fields.offsets)
            values = []
            has_parse_error = np.zeros(len(batch), bool)
            for positions, data_type in field_specs:
                position = np.take(positions, layouts)
                indices = pa.array(
                    starts + position, mask=(position < 0) | (position >= widths)
                )
                value, is_invalid = _parse_values(
                    fields.values.take(indices), data_type, null_markers
                )
                values.append(value)
                has_parse_error |= is_invalid
            yield pa.record_batch(
                [*passthrough, *values, widths, has_parse_error], column_names
            )

    value_ddls = [
        f"{get_value_column_name(i)} {data_type}"
        for i, (_, data_type) in enumerate(field_specs)
    ]
    ddl = ", ".join([*value_ddls, f"{WIDTH} int", f"{UNREADABLE} boolean"])
    schema = StructType(
        [
            *(lines_df.schema[name] for name in passthrough_columns),
            *StructType.fromDDL(ddl),
        ]
    )
    column_names = schema.names
    input_df = lines_df.select(
        *passthrough_columns,
        make_valid_utf8("line").alias("_record"),
        layout.alias("_own"),
    )
    return input_df.mapInArrow(parse_batches, schema)


def split_records(records: pa.Array, sep: str) -> pa.ListArray:
    """Split complete records into unquoted fields. ``sep`` must be a single ASCII character."""
    records = _normalize_quoting(records.cast(pa.string()), sep)
    _, offsets, data = records.buffers()
    offsets = np.frombuffer(offsets, np.int32)[records.offset :][: len(records) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].copy()
    offsets = offsets - offsets[0]
    quotes = np.flatnonzero(data == _QUOTE_BYTE)
    seps = np.flatnonzero(data == ord(sep))
    data[seps[np.searchsorted(quotes, seps) % 2 == 0]] = _SPLIT_SENTINEL

    # Opening and closing quotes alternate. One that reopens right after a close is an escaped quote.
    is_escaped = np.zeros(len(quotes), bool)
    is_escaped[2::2] = (quotes[2::2] == quotes[1:-1:2] + 1) & ~np.isin(
        quotes[2::2], offsets
    )
    quotes_to_drop = quotes[~is_escaped]
    unquoted_offsets = (offsets - np.searchsorted(quotes_to_drop, offsets)).astype(
        np.int32
    )
    buffers = [
        None,
        pa.py_buffer(unquoted_offsets),
        pa.py_buffer(np.delete(data, quotes_to_drop)),
    ]
    unquoted = pa.Array.from_buffers(pa.binary(), len(records), buffers)
    fields = pc.split_pattern(unquoted, bytes([_SPLIT_SENTINEL]))
    return pa.ListArray.from_arrays(fields.offsets, fields.values.view(pa.string()))


def _normalize_quoting(records: pa.Array, sep: str) -> pa.Array:
    """Requote records that have quotes in an unquoted field or text after a closing quote."""
    sep_pattern = rf"\x{ord(sep):02x}"
    field_pattern = f'(?:"(?:[^"]|"")*"|[^"{sep_pattern}]*)'
    is_malformed = pc.invert(
        pc.match_substring_regex(
            records, f"^{field_pattern}(?:{sep_pattern}{field_pattern})*$"
        )
    )
    if not is_malformed.true_count:
        return records
    parts_regex = re.compile(
        f'(?:"((?:[^"]++|"")*+)")?([^{sep_pattern}]*+){sep_pattern}'
    )

    def requote(record: str) -> str:
        matches = parts_regex.findall(record + sep)
        return sep.join(
            '"' + quoted + unquoted.replace('"', '""') + '"'
            for quoted, unquoted in matches
        )

    requoted = pa.array(
        map(requote, records.filter(is_malformed).to_pylist()), pa.string()
    )
    return pc.replace_with_mask(records, is_malformed, requoted)


def _parse_values(
    strings: pa.Array, data_type: str, null_markers: Sequence[str]
) -> tuple[pa.Array, np.ndarray]:
    """Return the parsed values and a mask of parse failures. Null markers are not failures."""
    null_markers = pa.array(null_markers, pa.string())
    if data_type not in INTEGER_BITS:
        return pc.if_else(pc.is_in(strings, null_markers), None, strings), np.zeros(
            len(strings), bool
        )
    encoded = strings.dictionary_encode()
    distinct_values = pc.if_else(
        pc.is_in(encoded.dictionary, null_markers), None, encoded.dictionary
    )
    numbers = _parse_integers(distinct_values, INTEGER_BITS[data_type])
    is_invalid = pc.and_(distinct_values.is_valid(), numbers.is_null()).take(
        encoded.indices
    )
    return numbers.take(encoded.indices), is_invalid.fill_null(False).to_numpy(
        zero_copy_only=False
    )


def _parse_integers(strings: pa.Array, bits: int) -> pa.Array:
    """Parse integers, allowing a sign and surrounding spaces. Invalid or overflowing ones are null."""
    is_integer = pc.match_substring_regex(strings, "^ *[+-]?[0-9]+ *$")
    signed = pc.ascii_trim(pc.if_else(is_integer, strings, None), " +")
    is_negative = pc.starts_with(signed, "-")
    digits = pc.ascii_ltrim(signed, "-0")
    padded = pc.ascii_lpad(digits, 19, "0")
    limit = pc.if_else(
        is_negative, f"{2 ** (bits - 1):019}", f"{2 ** (bits - 1) - 1:019}"
    )
    in_range = pc.and_(
        pc.less_equal(pc.binary_length(digits), 19), pc.less_equal(padded, limit)
    )
    normalized = pc.binary_join_element_wise(
        pc.if_else(is_negative, "-", ""), padded, ""
    )
    return pc.if_else(in_range, normalized, None).cast(f"int{bits}")
