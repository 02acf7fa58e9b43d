"""Backtests for linear models with categorical features whose categories change over time."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from gatecast.functions.metrics import metrics
from gatecast.models.features import Features
from gatecast.models.linear import LinearLearner
from gatecast.models.moments import iter_prior_moments
from gatecast.operators.frames import all_not_null, create_local_df
from gatecast.operators.joins import lookup_join
from gatecast.storage.shared import checkpoint, materialize


def backtest_with_categoricals(
    df: DataFrame,
    features: Features,
    period_col: str,
    learner: LinearLearner = LinearLearner(),
) -> DataFrame:
    """Evaluate each period of the integer ``period_col`` with a model fitted on all earlier ones.

    Rows with a label and all numeric features are counted in ``no_code`` if a category is null,
    otherwise in ``new_code`` if a category appears in no earlier labelled row, and otherwise in
    ``n``. Error metrics cover only the rows in ``n``. The first period with a labelled row that has
    all numeric features is excluded. One pass aggregates all periods and a second scores them. At
    most ``learner.max_sums`` category effects are buffered on the driver at a time.
    """
    spark = df.sparkSession
    df = df.filter(col(period_col).isNotNull())
    model_rows = []
    effect_buffers = {column: [] for column in features.categorical}
    flushed_dfs = {column: [] for column in effect_buffers}

    def buffer_to_df(column: str) -> DataFrame:
        schema = f"`{period_col}` long, `{column}` string, `_{column}` double"
        return create_local_df(spark, effect_buffers[column], schema)

    for period, moments in iter_prior_moments(
        df, features, col(period_col), learner.max_sums
    ):
        model = learner.solve(moments)
        slopes = [model.slopes[column] for column in features.numeric]
        model_rows.append((period, moments.n, model.intercept, slopes))
        for column, effects in model.effects.items():
            if (len(effect_buffers[column]) + len(effects)) * len(
                effect_buffers
            ) > learner.max_sums:
                flushed_dfs[column].append(materialize(buffer_to_df(column)))
                effect_buffers[column] = []
            effect_buffers[column] += (
                (period, category, effect or 0.0)
                for category, effect in effects.items()
            )

    valid_df = df.filter(features.labelled() & features.has_numbers())
    schema = (
        f"`{period_col}` long, n_train long, intercept double, slopes array<double>"
    )
    joined_df = lookup_join(
        valid_df, create_local_df(spark, model_rows, schema), [period_col]
    )
    for column, batch_dfs in flushed_dfs.items():
        effects_df = reduce(DataFrame.union, batch_dfs, buffer_to_df(column))
        joined_df = lookup_join(joined_df, effects_df, [period_col, column], "left")

    terms = [
        col(column) * col("slopes")[i] for i, column in enumerate(features.numeric)
    ]
    prediction = sum(
        [*terms, *(col(f"_{column}") for column in effect_buffers)], col("intercept")
    )
    has_categories = all_not_null(effect_buffers)
    has_effects = all_not_null(f"_{column}" for column in effect_buffers)
    metrics_df = (
        joined_df.withColumn("prediction", prediction)
        .groupBy(period_col, "n_train")
        .agg(
            count_if(~has_categories).alias("no_code"),
            count_if(has_categories & ~has_effects).alias("new_code"),
            count_if(has_effects).alias("n"),
            *metrics(["rmse", "mae", "bias"], features.label),
        )
    )
    metrics_df = checkpoint(metrics_df)
    return metrics_df.filter(
        col(period_col) > metrics_df.agg(F.min(period_col)).first()[0]
    )
