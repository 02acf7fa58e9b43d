"""Exact ranks and quantiles without sorting a whole group in a single task.

Ranks are computed from a histogram: one row per group and distinct value, with counts. Building it
is a regular aggregation, so partial aggregation reduces skewed groups and frequent values before
the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    log1p,
    row_number,
    signum,
    spark_partition_id,
    when,
)

from gatecast.operators.joins import join_null_safe
from gatecast.storage.shared import checkpoint

_RANGES_PER_E_FOLD = 256


def add_cumulative_counts(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    count_cols: Sequence[str] = ("n",),
    range_width: int | None = None,
) -> DataFrame:
    """Add ``c_upto`` (inclusive cumulative sum) and ``c_total`` for each count column ``c``.

    Values are bucketed into ranges of ``range_width``, by default 0.4% wide on a logarithmic scale.
    Cumulative sums are computed per range and offset by the totals of the preceding ranges, so no
    window partition holds a whole group.
    """
    scaled = (
        signum(value_col)
        * log1p(F.abs(col(value_col).cast("double")))
        * _RANGES_PER_E_FOLD
    )
    if range_width is not None:
        scaled = col(value_col) / range_width
    bucketed_df = histogram.withColumn("_range", floor(scaled))
    range_totals_df = bucketed_df.groupBy(*group_cols, "_range").agg(
        *(F.sum(c).alias(c) for c in count_cols)
    )

    group_window = Window.partitionBy(*group_cols)
    cumulative_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, 0
    )
    offsets_df = range_totals_df.select(
        *group_cols,
        "_range",
        *(
            (F.sum(c).over(cumulative_window) - col(c)).alias(f"{c}_upto")
            for c in count_cols
        ),
        *(F.sum(c).over(group_window).alias(f"{c}_total") for c in count_cols),
    )

    range_window = Window.partitionBy(*group_cols, "_range").orderBy(value_col)
    range_window = range_window.rowsBetween(Window.unboundedPreceding, 0)
    cumulative_cols = {
        f"{c}_upto": col(f"{c}_upto") + F.sum(c).over(range_window) for c in count_cols
    }
    return (
        join_null_safe(bucketed_df, offsets_df, [*group_cols, "_range"])
        .withColumns(cumulative_cols)
        .drop("_range")
    )


def with_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    output_col: str,
) -> DataFrame:
    """Add zero-based row numbers within each group. ``order_by`` must have no ties.

    Spark picks balanced range partitions by sampling, so the result is checkpointed to keep the
    boundaries stable. Rows are numbered per partition and offset by the preceding partitions' counts.
    """
    partitioned_df = df.repartitionByRange(*group_cols, *order_by)
    bucketed_df = checkpoint(partitioned_df.withColumn("_range", spark_partition_id()))
    offset = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy("_range")
    ) - col("count")
    offsets_df = (
        bucketed_df.groupBy(*group_cols, "_range")
        .count()
        .select(*group_cols, "_range", offset.alias(output_col))
    )
    local_index = (
        row_number().over(Window.partitionBy(*group_cols, "_range").orderBy(*order_by))
        - 1
    )
    joined_df = join_null_safe(bucketed_df, offsets_df, [*group_cols, "_range"])
    return joined_df.withColumn(output_col, col(output_col) + local_index).drop(
        "_range"
    )


def value_at_rank(value_col: str, rank: Column, count_col: str = "n") -> Column:
    """Aggregate cumulative counts to the ``rank``-th smallest value (one-based)."""
    return F.min(when(col(f"{count_col}_upto") >= rank, col(value_col)))


def quantile(value_col: str, probability: float, count_col: str = "n") -> Column:
    """Aggregate cumulative counts to a quantile, interpolating linearly between adjacent values."""
    position = (col(f"{count_col}_total") - 1) * probability
    lower = value_at_rank(value_col, floor(position) + 1, count_col)
    upper = value_at_rank(value_col, ceil(position) + 1, count_col)
    return lower + (upper - lower) * F.max(position - floor(position))


def centred_rank(count_col: str = "n") -> Column:
    """Return a value's rank (ties averaged) minus the overall mean rank, from cumulative counts."""
    return col(f"{count_col}_upto") - (col(count_col) + col(f"{count_col}_total")) / 2
