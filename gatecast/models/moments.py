"""Single-pass sufficient statistics for any number of linear fits.

A least-squares fit depends on the data only through the column means and centred cross-products.
Spark computes these per logical partition, such as a fold. Partition moments can be merged, so grid
search, refitting and cross-validation never rescan the data. Category co-occurrences are stored
sparsely, so there is no separate limit on the number of terms.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import batched, combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from gatecast.models.encoding import mask_categories_after_null
from gatecast.models.features import Features
from gatecast.operators.frames import collect_bounded, name_at_position, stack
from gatecast.storage.shared import scratch

# Default limit on aggregate rows collected: one per partition and category, or category pair.
MAX_SUMS = 4_000_000

# Placeholder for "no column" or "no category" in the grouping keys.
_NONE_SENTINEL = ""
# Dense multiplication is faster than sparse unless the dense matrix is this many times larger.
_FULL_MATRIX_GAIN = 20
# Approximate number of no-op aggregate updates per row that cost as much as two extra scans.
_IDLE_UPDATES_PER_SCAN = 64


class Term(NamedTuple):
    """A numeric column or, if ``code`` is set, the one-hot indicator of a single category."""

    column: str
    code: str | None = None


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics of ``n`` complete rows. Arrays are indexed by label, then ``terms``.

    ``numbers`` counts the numeric columns, including the label. ``comoments`` holds the centred
    cross-product of each term with each numeric column. Each row of ``pairs`` holds the indices of
    two indicators and their co-occurrence count.
    """

    features: Features
    terms: tuple[Term, ...]
    n: int
    mean: np.ndarray
    comoments: np.ndarray
    pairs: np.ndarray
    low: np.ndarray
    high: np.ndarray
    seen: np.ndarray

    @classmethod
    def empty(cls, features: Features, terms: Iterable[Term]) -> "Moments":
        terms = tuple(terms)
        size = len(terms) + 1
        num_numeric = len(features.numeric) + 1
        arrays = (
            np.zeros(size),
            np.zeros((size, num_numeric)),
            np.zeros((0, 3), np.int64),
        )
        bounds = np.full(num_numeric, np.inf), np.full(num_numeric, -np.inf)
        return cls(features, terms, 0, *arrays, *bounds, np.zeros(size))

    def __add__(self, other: "Moments") -> "Moments":
        """Merge two sets of moments using the update of Chan, Golub and LeVeque (1979)."""
        n = self.n + other.n
        delta = other.mean - self.mean
        other_weight = other.n / max(n, 1)
        pairs = np.concatenate([self.pairs, other.pairs])
        keys = pairs[:, 0] * len(self.mean) + pairs[:, 1]
        _, first_indices, group_ids = np.unique(
            keys, return_index=True, return_inverse=True
        )
        correction = self.n * other_weight * np.outer(delta, delta[: self.numbers])
        return replace(
            self,
            n=n,
            mean=self.mean + other_weight * delta,
            comoments=self.comoments + other.comoments + correction,
            pairs=np.c_[
                pairs[first_indices, :2],
                np.bincount(group_ids, pairs[:, 2]).astype(np.int64),
            ],
            low=np.minimum(self.low, other.low),
            high=np.maximum(self.high, other.high),
            seen=self.seen + other.seen,
        )

    @property
    def numbers(self) -> int:
        return len(self.low)

    def only(self, features: Features) -> "Moments":
        """Return the moments for a subset of the features, over the same rows."""
        mask = np.array(
            [True, *(term.column in features.columns for term in self.terms)]
        )
        numeric_mask = mask[: self.numbers]
        new_indices = np.cumsum(mask) - 1
        pairs = self.pairs[mask[self.pairs[:, :2]].all(axis=1)]
        return Moments(
            features,
            tuple(term for term in self.terms if term.column in features.columns),
            self.n,
            self.mean[mask],
            self.comoments[mask][:, numeric_mask],
            np.c_[new_indices[pairs[:, :2]], pairs[:, 2]],
            self.low[numeric_mask],
            self.high[numeric_mask],
            self.seen[mask],
        )

    def deviations(self) -> np.ndarray:
        """Return population standard deviations, exactly 0 for constants despite rounding error."""
        numeric_variances = np.where(
            self.low < self.high, np.diag(self.comoments) / self.n, 0.0
        )
        freqs = self.mean[self.numbers :]
        return np.sqrt(
            np.maximum(np.append(numeric_variances, freqs * (1 - freqs)), 0.0)
        )

    def covariance(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that multiplies a vector by the covariance of the label and terms."""
        k = self.numbers
        size = len(self.mean) - self.numbers
        numeric_cov = self.comoments / self.n
        freqs = self.mean[k:]
        row_idx, col_idx = (
            np.append(self.pairs[:, :2], self.pairs[:, 1::-1], axis=0).T - k
        )
        joint_freqs, dense = np.tile(self.pairs[:, 2], 2) / self.n, None
        if size * size <= _FULL_MATRIX_GAIN * len(joint_freqs):
            dense = np.zeros((size, size))
            dense[row_idx, col_idx] = joint_freqs

        def matvec(vector: np.ndarray) -> np.ndarray:
            cat_vector = vector[k:]
            pair_product = (
                np.bincount(row_idx, joint_freqs * cat_vector[col_idx], size)
                if dense is None
                else dense @ cat_vector
            )
            cat_block_product = pair_product + freqs * (cat_vector - freqs @ cat_vector)
            cat_result = numeric_cov[k:] @ vector[:k] + cat_block_product
            return np.concatenate([vector @ numeric_cov, cat_result])

        return matvec


@dataclass(frozen=True)
class PartitionedMoments:
    """Moments for each logical partition of a dataset, all sharing the same terms."""

    nothing: Moments
    by_part: dict

    def total(self, partitions: Iterable | None = None) -> Moments:
        """Merge the moments of ``partitions``, or of all partitions by default."""
        partitions = sorted(self.by_part) if partitions is None else partitions
        selected = (self.by_part[key] for key in partitions if key in self.by_part)
        return reduce(Moments.__add__, selected, self.nothing)


def compute_moments(
    df: DataFrame, features: Features, partition_col: Column, max_sums: int = MAX_SUMS
) -> PartitionedMoments:
    """Aggregate labelled rows by ``partition_col``, which must be low-cardinality and non-null.

    Incomplete rows are excluded from the sums, but their categories count as seen. Raises an error
    above ``max_sums`` aggregate rows; use ``models.wide`` for a column with too many categories to
    fit on one machine.
    """
    sums = collect_bounded(_aggregate_sums(df, features, partition_col), max_sums)
    terms = _terms(sums, features)
    return PartitionedMoments(
        Moments.empty(features, terms),
        dict(_iter_partition_moments(sums, features, terms)),
    )


def iter_prior_moments(
    df: DataFrame, features: Features, period_col: Column, max_sums: int = MAX_SUMS
) -> Iterator[tuple[object, Moments]]:
    """Yield each period in order with the cumulative moments of all earlier ones, in one pass.

    Aggregates are collected in batches of periods, so ``max_sums`` does not limit the period count.
    """
    with scratch(df.sparkSession) as store:
        sums_df = store(_aggregate_sums(df, features, period_col))
        codes = collect_bounded(sums_df.select("column", "code").distinct(), max_sums)
        terms = _terms(codes, features)
        row_counts = dict(sums_df.groupBy("_part").count().collect())
        cumulative = Moments.empty(features, terms)
        for periods in batched(
            sorted(row_counts), max(max_sums // max([1, *row_counts.values()]), 1)
        ):
            batch_sums = collect_bounded(
                sums_df.filter(col("_part").isin(*periods)), max_sums
            )
            for period, moments in _iter_partition_moments(batch_sums, features, terms):
                yield period, cumulative
                cumulative += moments


def _aggregate_sums(
    df: DataFrame, features: Features, partition_col: Column
) -> DataFrame:
    """Aggregate to one row per partition and numeric column, category or category pair.

    Each input row is exploded into its few non-zero terms. This keeps the aggregation narrow enough
    for whole-stage codegen, and map-side aggregation handles skewed keys such as hub airports. Each
    numeric column gets its covariance with every numeric column, and each category gets their sums
    over its rows. With many of both, most of these updates would be no-ops, so numeric columns,
    categories and pairs are then aggregated in separate scans.
    """
    numeric_cols = (features.label, *features.numeric)
    values = [col(f"_x{i}") for i in range(len(numeric_cols))]
    masked_values = {
        f"_x{i}": when(col("_complete"), col(column).cast("double"))
        for i, column in enumerate(numeric_cols)
    }
    codes = mask_categories_after_null(features.categorical)
    if features.optional_codes:
        codes = {column: col(column).cast("string") for column in codes}
    prepared_df = (
        df.filter(features.labelled())
        .withColumns({"_part": partition_col, "_complete": features.complete()})
        .withColumns(masked_values | codes)
    )

    # The (column, other column) entries a row explodes into: numerics, indicators, indicator pairs.
    kinds = [
        (column, _NONE_SENTINEL) for column in (*numeric_cols, *features.categorical)
    ]
    code_offset = len(numeric_cols)
    pair_offset = len(kinds)
    kinds += [
        (second, first) for first, second in combinations(features.categorical, 2)
    ]

    def aggregate_range(start: int, end: int) -> DataFrame:
        def build_code_expr(side: int) -> Column:
            code = lit(_NONE_SENTINEL)
            for kind in range(max(start, code_offset), end):
                if kinds[kind][side] != _NONE_SENTINEL:
                    code = when(col("_kind") == kind, col(kinds[kind][side])).otherwise(
                        code
                    )
            return code

        agg_exprs = [
            "count(*) seen",
            "count(_value) n",
            "min(_value) low",
            "max(_value) high",
        ]
        for i in range(len(numeric_cols)):
            if start < pair_offset:
                agg_exprs.append(f"sum(_x{i}) sum{i}")
            if start < code_offset:
                agg_exprs.append(
                    f"covar_pop(if(_kind < {code_offset}, _value, NULL), _x{i}) covar{i}"
                )
        kind_values = (
            values[kind if kind < code_offset else 0] for kind in range(start, end)
        )
        exploded_df = prepared_df.select("*", stack(kind_values, "_place", "_value"))
        group_keys = (
            "_part",
            "_kind",
            build_code_expr(0).alias("code"),
            build_code_expr(1).alias("other_code"),
        )
        grouped = exploded_df.withColumn("_kind", col("_place") + start).groupBy(
            *group_keys
        )
        return grouped.agg(*map(expr, agg_exprs)).dropna(subset=["code", "other_code"])

    split_points = {0, len(kinds)}
    if (len(kinds) - code_offset) * len(numeric_cols) > _IDLE_UPDATES_PER_SCAN:
        split_points |= {code_offset, pair_offset}
    range_dfs = (aggregate_range(*bounds) for bounds in pairwise(sorted(split_points)))
    sums_df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), range_dfs)
    columns, other_columns = (
        name_at_position("_kind", names) for names in zip(*kinds, strict=True)
    )
    return sums_df.withColumns({"column": columns, "other_column": other_columns})


def _terms(sums: pa.Table, features: Features) -> list[Term]:
    terms = [Term(column) for column in features.numeric]
    for column in features.categorical:
        codes = sums.filter(pc.field("column") == column)["code"].unique().to_pylist()
        terms += [Term(column, code) for code in sorted(codes)]
    return terms


def _iter_partition_moments(
    sums: pa.Table, features: Features, terms: list[Term]
) -> Iterator[tuple]:
    """Yield each partition key in sorted order with its moments."""
    all_terms = [Term(features.label), *terms]
    term_index = {
        (column, code or _NONE_SENTINEL): i
        for i, (column, code) in enumerate(all_terms)
    }

    def get_indices(columns: pa.ChunkedArray, codes: pa.ChunkedArray) -> list[int]:
        return [
            term_index[key]
            for key in zip(columns.to_pylist(), codes.to_pylist(), strict=True)
        ]

    def build_moments(partition_sums: pa.Table) -> Moments:
        empty_moments = Moments.empty(features, terms)
        term_sums = partition_sums.filter(pc.field("other_column") == _NONE_SENTINEL)
        indices = get_indices(term_sums["column"], term_sums["code"])
        k = empty_moments.numbers

        def to_vector(name: str, fill_value: float = 0.0) -> np.ndarray:
            values = np.full(len(all_terms), fill_value)
            values[indices] = term_sums[name].cast(pa.float64()).fill_null(fill_value)
            return values

        def to_matrix(prefix: str) -> np.ndarray:
            return np.column_stack([to_vector(f"{prefix}{i}") for i in range(k)])

        counts, totals = to_vector("n"), to_matrix("sum")
        n = int(counts[0])
        mean = np.append(totals[0], counts[k:]) / max(n, 1)
        # Shifting by an integer first is exact and reduces the rounding error from centring.
        shifted_totals = totals - np.outer(counts, np.rint(mean[:k]))
        cat_comoments = shifted_totals[k:] - np.outer(mean[k:], shifted_totals[0])
        pairs = partition_sums.filter(
            (pc.field("other_column") != _NONE_SENTINEL) & (pc.field("n") > 0)
        )
        pair_indices = (
            get_indices(pairs[f"{side}column"], pairs[f"{side}code"])
            for side in ("", "other_")
        )
        return replace(
            empty_moments,
            n=n,
            mean=mean,
            comoments=np.vstack([n * to_matrix("covar")[:k], cat_comoments]),
            pairs=np.column_stack([*pair_indices, pairs["n"].to_numpy()]).astype(
                np.int64
            ),
            low=to_vector("low", np.inf)[:k],
            high=to_vector("high", -np.inf)[:k],
            seen=to_vector("seen"),
        )

    for partition_key in sorted(sums["_part"].unique().to_pylist()):
        yield partition_key, build_moments(
            sums.filter(pc.field("_part") == partition_key)
        )
