"""Bottom-k MinHash fingerprints: the ``k`` smallest hashes of a text's word shingles, sorted.

A sketch is a uniform sample of the distinct shingles, and sampling is consistent across texts. Two
sketches therefore estimate the overlap of their texts with a standard error of at most
``0.5 / sqrt(k)``. Texts with fewer than ``k`` distinct shingles are stored in full, so their
results are exact.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    explode_outer,
    get,
    least,
    lit,
    lower,
    lpad,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from gatecast.llm.columns import bind_once, shingle_hashes
from gatecast.llm.documents import unique_column_name

_MAX_HASH = 2**63 - 1


@dataclass(frozen=True)
class BottomKSketcher:
    """Builds and compares ``array<bigint>`` sketches with a fixed size and shingle width.

    Null, empty and blank texts produce an empty sketch. A text with fewer than ``width`` words is
    a single shingle. Operations on a null sketch return null.
    """

    k: int = 128
    width: int = 5

    def __post_init__(self) -> None:
        if self.k < 2:
            raise ValueError("A sketch needs room for at least two hashes.")

    def sketch(self, text: Column | str) -> Column:
        return self._smallest(shingle_hashes(text, self.width))

    def with_sketch(
        self, docs: DataFrame, text_col: str = "text", sketch_col: str = "sketch"
    ) -> DataFrame:
        return docs.withColumn(sketch_col, self.sketch(text_col))

    def merge(self, *sketches: Column) -> Column:
        """Merge the sketches of several chunks into a sketch of the union of their shingles.

        The result equals the full text's sketch if adjacent chunks overlap by ``width - 1`` words.
        """
        return self._smallest(concat(*sketches))

    def merge_groups(
        self, df: DataFrame, group_cols: Sequence[str], sketch_col: str = "sketch"
    ) -> DataFrame:
        """Merge the sketches in ``sketch_col`` for each group, such as a source or a book.

        Spark keeps only a group's ``k`` smallest hashes per task before the window shuffle, so
        groups can be arbitrarily large. Null keys form their own group.
        """
        rank_col = unique_column_name("rank")
        hashes = df.select(
            *group_cols, explode_outer(sketch_col).alias(sketch_col)
        ).distinct()
        window = Window.partitionBy(*group_cols).orderBy(asc_nulls_last(sketch_col))
        bottom_k = hashes.withColumn(rank_col, row_number().over(window)).filter(
            col(rank_col) <= self.k
        )
        return bottom_k.groupBy(*group_cols).agg(
            sort_array(collect_list(sketch_col)).alias(sketch_col)
        )

    def resemblance(self, a: Column, b: Column) -> Column:
        """Estimate the Jaccard similarity of two shingle sets; 1 if both are empty."""
        return self._compare(
            a,
            b,
            lambda n: when(n.a + n.b == 0, 1.0).otherwise(
                n.both / (n.a + n.b - n.both)
            ),
        )

    def containment(self, a: Column, b: Column) -> Column:
        """Estimate the fraction of shingles in ``a`` that are also in ``b``; 1 if ``a`` is empty.

        Returns null if ``b`` is so much larger that no hash of ``a`` falls in its sketch's range.
        """
        return self._compare(
            a, b, lambda n: when(size(a) == 0, 1.0).otherwise(try_divide(n.both, n.a))
        )

    def distinct_count(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles with the k-minimum values (KMV) estimator."""
        range_fraction = (array_max(sketch).cast("double") + 2.0**63) / 2.0**64
        return when(size(sketch) < self.k, size(sketch)).otherwise(
            (self.k - 1) / range_fraction
        )

    def _smallest(self, hashes: Column) -> Column:
        return F.slice(sort_array(array_distinct(hashes)), 1, self.k)

    def _compare(
        self, a: Column, b: Column, estimator: Callable[[Column], Column]
    ) -> Column:
        """Apply ``estimator`` to the per-sketch and shared hash counts in the range both cover."""

        def count_hashes(threshold: Column) -> Column:
            count_a, count_b = (
                size(F.filter(sketch, lambda h: h <= threshold)) for sketch in (a, b)
            )
            count_both = size(array_intersect(a, b))
            return struct(
                count_a.alias("a"), count_b.alias("b"), count_both.alias("both")
            )

        threshold = least(get(a, self.k - 1), get(b, self.k - 1), lit(_MAX_HASH))
        return bind_once(bind_once(threshold, count_hashes), estimator)


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string of 16 lowercase hex digits per hash."""
    return lower(array_join(transform(sketch, lambda h: lpad(F.hex(h), 16, "0")), ""))
