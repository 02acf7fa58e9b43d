"""Target encoding: represent each categorical level by its mean delay relative to the global mean.

This suits high-cardinality features such as routes (Micci-Barreca, "A Preprocessing Scheme
for High-Cardinality Categorical Attributes", 2001). Including a row's own label in its mean would
cause target leakage, so training rows are split into folds and encoded out-of-fold. A single
aggregation computes the means for all folds, and they are never collected to the driver.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.param import Param, Params
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    element_at,
    expr,
    length,
    lit,
    try_divide,
    when,
)

from gatecast.functions.numbers import finite_or_null
from gatecast.models.tabled import LookupTableModel
from gatecast.operators.frames import name_at_position, stack
from gatecast.operators.joins import BROADCAST_THRESHOLD_BYTES
from gatecast.storage.shared import materialize

# Column holding a training row's fold. It is absent or null for all other rows.
FOLD_COL = "fold"

# Maps each categorical feature to the SQL expressions that form its composite key.
Categories = Mapping[str, Sequence[str]]


class TargetEncoderModel(LookupTableModel):
    """Adds a ``<category>_effect`` column per categorical feature, with 0 for unseen levels.

    ``table`` holds an ``effects`` array per ``category`` and ``level``: one out-of-fold effect for
    each fold, followed by the effect computed from all folds.
    """

    categories = Param(
        Params._dummy(), "categories", "the expressions of each category"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        index = (
            coalesce(col(FOLD_COL) + 1, lit(-1))
            if FOLD_COL in dataset.columns
            else lit(-1)
        )
        effect = coalesce(element_at("_value", index), lit(0.0))
        encoded_df = dataset
        for name, key_exprs in self.getOrDefault("categories").items():
            encoded_df = self.with_value(
                encoded_df.withColumn("_level", _encode_level_key(key_exprs)),
                name,
                "effects",
            )
            encoded_df = encoded_df.withColumn(f"{name}_effect", effect).drop("_value")
        return encoded_df


@dataclass(frozen=True)
class TargetEncoder:
    """Encodes each level as ``sum(label - mean label) / (count + smoothing)`` over its rows.

    Levels are matched exactly, and null is its own level. ``broadcast_bytes`` only affects the
    query plan.
    """

    categories: Categories
    folds: int = 5
    smoothing: float = 20
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(f"{name}_effect" for name in self.categories)

    def fit(self, df: DataFrame, label_col: str) -> TargetEncoderModel:
        """Fit on rows that have a label and a ``FOLD_COL`` value, from 0 to ``folds - 1``."""
        levels = stack(
            map(_encode_level_key, self.categories.values()), "category", "level"
        )
        labelled_df = df.withColumn("_y", finite_or_null(col(label_col))).dropna(
            subset=["_y", FOLD_COL]
        )
        fold_stats = labelled_df.select(FOLD_COL, "_y", levels).groupBy(
            "category", "level", FOLD_COL
        )
        fold_stats = fold_stats.agg(
            count("*").cast("double").alias("n"), F.sum("_y").alias("total")
        )
        # The extra fold index matches no rows, so holding it out aggregates over all folds.
        holdout_folds = range(self.folds + 1)
        agg_exprs = {
            f"{name}{fold}": F.sum(
                when(col(FOLD_COL) != fold, col(name)).otherwise(0.0)
            )
            for fold in holdout_folds
            for name in ("n", "total")
        }
        level_stats = fold_stats.groupBy("category", "level").agg(
            *(s.alias(n) for n, s in agg_exprs.items())
        )
        global_stats = level_stats.groupBy("category").agg(
            *(F.sum(n).alias(f"all_{n}") for n in agg_exprs)
        )

        def compute_effect(fold: int) -> Column:
            n, total, global_n, global_total = (
                col(f"{name}{fold}") for name in ("n", "total", "all_n", "all_total")
            )
            # Divide last so a single-level feature gets exactly 0, not rounding noise to overfit.
            effect = try_divide(
                total * global_n - n * global_total, global_n * (n + self.smoothing)
            )
            return coalesce(effect, lit(0.0))

        joined_df = level_stats.join(broadcast(global_stats), "category")
        effects = array(*map(compute_effect, holdout_folds)).alias("effects")
        model = TargetEncoderModel()
        category = name_at_position("category", self.categories)
        lookup_df = materialize(joined_df.select(category, "level", effects))
        model.keep(lookup_df, 8 * (self.folds + 8), self.broadcast_bytes)
        model.set(model.categories, dict(self.categories))
        return model


def _encode_level_key(parts: Sequence[str]) -> Column:
    """Concatenate the values into a non-null string key. Length prefixes prevent collisions."""
    values = (expr(part).cast("string") for part in parts)
    return concat_ws(",", *(concat_ws(":", length(value), value) for value in values))
