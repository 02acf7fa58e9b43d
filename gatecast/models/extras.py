"""A learner for high-cardinality features, whose models can be compared, saved and served.

Some columns, such as the tail number, are often null or unseen in training, so skipping those rows
would drop a lot of data. Columns listed as *extras* never cause a row to be dropped: null is its
own category, and an unseen category contributes zero to the prediction.
"""

from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.param import Param, Params
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from gatecast.models.features import Features
from gatecast.models.linear import LinearLearner, LinearModel
from gatecast.models.sparse import MAX_LOCAL_ENTRIES
from gatecast.models.tabled import LookupTableModel
from gatecast.models.wide import fit_wide
from gatecast.operators.frames import create_local_df
from gatecast.operators.joins import BROADCAST_THRESHOLD_BYTES
from gatecast.storage.shared import materialize


class CategoricalEffectsModel(LookupTableModel):
    """Adds the ``effect`` of the row's category in each ``extras`` column to ``prediction``."""

    extras = Param(Params._dummy(), "extras", "the columns whose values have effects")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = dataset
        adjusted_prediction = col("prediction") + coalesce("_value", lit(0.0))
        for column in self.getOrDefault("extras"):
            scored_df = self.with_value(
                scored_df.withColumn("_level", encode_null_safe(column)),
                column,
                "effect",
            )
            scored_df = scored_df.withColumn("prediction", adjusted_prediction).drop(
                "_value"
            )
        return scored_df


@dataclass(frozen=True)
class WideLinearLearner:
    """Fits a ridge ``learner`` on the features plus the one-hot encoded ``extras`` columns.

    The first of ``extras`` may have unbounded cardinality, as in ``wide.fit_wide``.
    ``local_entries`` and ``broadcast_bytes`` affect only the execution plan, not the result.
    """

    extras: tuple[str, ...] = ("tail_num",)
    learner: LinearLearner = LinearLearner()
    local_entries: int = field(default=MAX_LOCAL_ENTRIES, repr=False)
    broadcast_bytes: int = field(default=BROADCAST_THRESHOLD_BYTES, repr=False)

    def fit(self, df: DataFrame, features: Features) -> PipelineModel:
        columns = features.plus(categorical=self.extras).columns
        if not self.extras or len(set(columns)) < len(columns):
            raise ValueError(
                f"Needs extras, and each column only once: {', '.join(columns)}"
            )
        wide_col = self.extras[0]
        narrow_cols = self.extras[1:]
        encoded_df = df.withColumns(
            {column: encode_null_safe(column) for column in self.extras}
        )
        narrow_features = features.plus(categorical=narrow_cols)
        wide_model = fit_wide(
            encoded_df, narrow_features, wide_col, self.learner, self.local_entries
        )

        effects_by_column = wide_model.narrow.effects
        schema = "category string, level string, effect double"
        narrow_effect_rows = (
            (column, *entry)
            for column in narrow_cols
            for entry in effects_by_column[column].items()
        )
        wide_effects_df = wide_model.effects.select(lit(wide_col), wide_col, "effect")
        effects_model = CategoricalEffectsModel()
        effects_model.set(effects_model.extras, list(self.extras))
        effects_df = materialize(
            create_local_df(df.sparkSession, narrow_effect_rows, schema).union(
                wide_effects_df
            )
        )
        effects_model.keep(
            effects_df, value_bytes=32, broadcast_bytes=self.broadcast_bytes
        )

        base_effects = {
            column: effects_by_column[column] for column in features.categorical
        }
        coefficients = (
            wide_model.narrow.intercept,
            wide_model.narrow.slopes,
            base_effects,
        )
        return PipelineModel(
            [LinearModel.of(*coefficients, features.optional_codes), effects_model]
        )


def encode_null_safe(column: str) -> Column:
    """Encode a column as a non-null string, mapping null to a value distinct from all others."""
    return expr(f"coalesce(concat('=', string(`{column}`)), '')")
