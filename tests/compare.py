"""Comparing results with DuckDB's, as bags of rows."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from gatecast.sources.tables import SCHEMAS


def query(data_dir: str, sql: str) -> pa.Table:
    """Run SQL over the tables that are in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_tables_equal(
    found: DataFrame, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Equal names, types and rows, in any order. Doubles may differ by rounding."""
    table = found.toArrow()
    assert table.column_names == expected.column_names
    assert [_normalize_type(t) for t in table.schema.types] == [
        _normalize_type(t) for t in expected.schema.types
    ]
    assert_rows_equal(_to_rows(table), _to_rows(expected), tolerance)


def assert_rows_equal(
    found: list[tuple], expected: list[tuple], tolerance: float = 1e-9
) -> None:
    assert len(found) == len(expected)
    for ours, theirs in zip(
        sorted(found, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert all(
            _is_close(a, b, tolerance) for a, b in zip(ours, theirs, strict=True)
        ), f"{ours} is not {theirs}"


def _to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_normalize_type(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sort_key(row: tuple) -> tuple:
    exact = [
        "" if isinstance(value, float) or value is None else repr(value)
        for value in row
    ]
    return exact, [
        f"{value:.6g}" if isinstance(value, float) else repr(value) for value in row
    ]


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if not (isinstance(a, float) and isinstance(b, float)):
        return a == b
    both_nan = math.isnan(a) and math.isnan(b)
    return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
