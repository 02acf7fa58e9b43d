"""Helpers for reshaping DataFrames and safely moving data to and from the driver."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    inline,
    lit,
    posexplode,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class RowLimitExceededError(Exception):
    """Raised when a result has too many rows to collect to the driver."""


def collect_bounded(df: DataFrame, max_rows: int) -> pa.Table:
    """Collect ``df`` as an Arrow table, raising ``RowLimitExceededError`` above ``max_rows``.

    At most ``max_rows + 1`` rows are fetched.
    """
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise RowLimitExceededError(
            f"More than {max_rows} rows of {', '.join(df.columns)}"
        )
    return table


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows. Its size is known and it needs no Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown through them.

    Use this for expensive expressions such as parsing, which Spark would otherwise inline into
    every downstream filter that references them. Filters cannot be pushed through a generator, so
    the expressions are evaluated in a single-row generator.
    """
    computed = struct(*(column.alias(name) for name, column in columns.items()))
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_cols, inline(array(computed)))


def stack(columns: Iterable[Column], position_col: str, value_col: str) -> Column:
    """Return a generator that unpivots ``columns`` to one row each, so they share a single scan.

    Grouping by position is faster than grouping by name, so map positions to names afterwards with
    ``name_at_position`` or ``fill_missing_summary_rows``.
    """
    return posexplode(array(*columns)).alias(position_col, value_col)


def name_at_position(position_col: str, names: Iterable[str]) -> Column:
    return get(lit(list(names)), position_col).alias(position_col)


def fill_missing_summary_rows(
    summary_df: DataFrame,
    position_col: str,
    names: Sequence[str],
    count_cols: Sequence[str] = (),
) -> DataFrame:
    """Replace positions with ``names``, adding a row with zero counts for each missing position."""
    positions = summary_df.sparkSession.range(len(names), numPartitions=1)
    expected_df = positions.select(col("id").cast("int").alias(position_col))
    filled_counts = {name: coalesce(name, lit(0)) for name in count_cols}
    joined_df = expected_df.join(summary_df, position_col, "left")
    return joined_df.withColumns(
        {**filled_counts, position_col: name_at_position(position_col, names)}
    )


def unpivot_aggregates(
    df: DataFrame, structs: Iterable[Column], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute several structs of aggregates in one aggregation and return one row per struct."""
    aggregated_df = df.groupBy(*group_cols).agg(array(*structs).alias("_each"))
    return aggregated_df.select(*group_cols, inline("_each"))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


def all_not_null(columns: Iterable[str]) -> Column:
    return all_of(col(column).isNotNull() for column in columns)
