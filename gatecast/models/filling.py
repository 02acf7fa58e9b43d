"""A linear model that scores every row by imputing numeric nulls and ignoring null categories."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import Model, PipelineModel
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    get,
    grouping,
    lit,
)

from gatecast.functions.numbers import finite_or_null
from gatecast.models.encoding import MAX_CATEGORIES
from gatecast.models.features import Features
from gatecast.models.linear import LinearLearner
from gatecast.operators.frames import collect_bounded, create_local_df, stack
from gatecast.operators.ranks import add_cumulative_counts, value_at_rank


class MedianFill(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``<column>_filled`` and a ``<column>_missing`` flag, which is 1 for imputed values.

    Null and non-finite values are imputed with the lower median of the row's group. If the group
    is null or has no values, the global median is used, or 0 if the column has no values at all.
    """

    fills = Param(Params._dummy(), "fills", "the medians, overall and for each group")

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        group_col: str,
        max_categories: int = MAX_CATEGORIES,
    ) -> "MedianFill":
        """Compute exact medians in one scan, using value counts to avoid sorting skewed groups."""
        stacked_values = stack(
            (finite_or_null(col(column)) for column in columns), "column", "value"
        )
        values_df = df.select(
            col(group_col).cast("string").alias("code"), stacked_values
        )
        keys = ["column", "value", "code"]
        counts = values_df.dropna(subset="value").groupingSets([keys, keys[:2]], *keys)
        counts = counts.agg(count("*").alias("n"), grouping("code").alias("overall"))
        histogram_df = counts.filter("overall = 1 OR code IS NOT NULL")
        cumulative_df = add_cumulative_counts(histogram_df, ["column", "code"], "value")
        median = value_at_rank("value", ceil(col("n_total") / 2)).alias("median")
        medians_df = cumulative_df.groupBy("column", "code").agg(median)

        medians_by_group = {None: [0.0] * len(columns)}
        for row in collect_bounded(
            medians_df, (max_categories + 1) * len(columns)
        ).to_pylist():
            group_medians = medians_by_group.setdefault(
                row["code"], [None] * len(columns)
            )
            group_medians[row["column"]] = row["median"]
        model = cls()
        global_medians = dict(zip(columns, medians_by_group.pop(None), strict=True))
        model.set(
            model.fills,
            {
                "group": group_col,
                "overall": global_medians,
                "by_code": medians_by_group,
            },
        )
        return model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Impute using a broadcast join, which is safe because ``learn`` bounds the table size."""
        fills = self.getOrDefault("fills")
        schema = "_code string, _medians array<double>"
        medians_df = broadcast(
            create_local_df(dataset.sparkSession, fills["by_code"].items(), schema)
        )
        join_condition = col(fills["group"]).cast("string") == col("_code")
        output_cols = {}
        for position, (column, global_median) in enumerate(fills["overall"].items()):
            value = finite_or_null(col(column))
            output_cols[f"{column}_filled"] = coalesce(
                value, get("_medians", position), lit(global_median)
            )
            output_cols[f"{column}_missing"] = value.isNull().cast("int")
        return (
            dataset.join(medians_df, join_condition, "left")
            .withColumns(output_cols)
            .drop("_code", "_medians")
        )


@dataclass(frozen=True)
class ImputedLinearLearner:
    """Fits a median imputer and a linear model as one pipeline, with missing flags as features."""

    group: str = "origin"
    learner: LinearLearner = LinearLearner()
    max_codes: int = field(default=MAX_CATEGORIES, repr=False)

    def fit(self, df: DataFrame, features: Features) -> PipelineModel:
        input_cols = features.plus(categorical=(self.group,)).columns
        df = df.filter(features.labelled()).select(
            features.label, *dict.fromkeys(input_cols)
        )
        imputer = MedianFill.learn(df, features.numeric, self.group, self.max_codes)
        numeric_cols = (
            f"{column}_{suffix}"
            for suffix in ("filled", "missing")
            for column in features.numeric
        )
        imputed_features = Features(
            tuple(numeric_cols),
            features.categorical,
            features.label,
            optional_codes=True,
        )
        return PipelineModel(
            [imputer, self.learner.fit(imputer.transform(df), imputed_features)]
        )
