"""One linear model per group or period, all fitted in a single aggregation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col

from gatecast.functions.metrics import metrics
from gatecast.functions.ridge import RidgeExpressions
from gatecast.models.features import Features
from gatecast.operators.joins import lookup_join
from gatecast.operators.split import is_train_row
from gatecast.storage.shared import checkpoint


def build_ridge_columns(features: Features, reg_param: float = 0.1) -> RidgeExpressions:
    if features.categorical:
        raise ValueError("Models per group take numeric features only.")
    return RidgeExpressions(features.label, features.numeric, reg_param)


def fit_models_per_group(
    bucketed_df: DataFrame, features: Features, group_col: str
) -> DataFrame:
    """Fit and evaluate a model for each non-null group that has training rows.

    ``rmse`` is the test error of the group's model, and ``overall_rmse`` is the error on the same
    rows of a global model fitted on all groups.
    """
    ridge = build_ridge_columns(features)
    train_moments = col("train")
    test_moments = col("test")
    moments_df = checkpoint(
        bucketed_df.filter(features.complete())
        .groupBy(group_col)
        .agg(
            ridge.moments(is_train_row()).alias("train"),
            ridge.moments(~is_train_row()).alias("test"),
        )
    )
    (global_model,) = (
        moments_df.agg(ridge.merge(train_moments).alias("train"))
        .select(ridge.fit(train_moments))
        .first()
    )
    models_df = moments_df.filter(
        col(group_col).isNotNull() & (train_moments["n"] > 0)
    ).withColumns(
        {"own": ridge.fit(train_moments), "overall": ridge.literal(global_model)}
    )
    return models_df.select(
        group_col,
        train_moments["n"].alias("n_train"),
        "own.*",
        test_moments["n"].alias("n"),
        ridge.rmse(col("own"), test_moments).alias("rmse"),
        ridge.rmse(col("overall"), test_moments).alias("overall_rmse"),
    )


def backtest(df: DataFrame, features: Features, period_col: str) -> DataFrame:
    """Evaluate each period except the first with a model fitted on all earlier periods.

    Takes two passes regardless of the number of periods: one to aggregate and one to score.
    """
    ridge = build_ridge_columns(features)
    prior_moments = col("past")
    df = df.filter(features.complete() & col(period_col).isNotNull())
    prior_window = Window.orderBy(period_col).rowsBetween(Window.unboundedPreceding, -1)
    models_df = (
        df.groupBy(period_col)
        .agg(ridge.moments().alias("moments"))
        .select(period_col, ridge.merge(col("moments"), prior_window).alias("past"))
        .filter(prior_moments["n"] > 0)
        .select(
            period_col,
            prior_moments["n"].alias("n_train"),
            ridge.fit(prior_moments).alias("model"),
        )
    )
    scored_df = lookup_join(df, models_df, [period_col]).withColumn(
        "prediction", ridge.predict(col("model"))
    )
    metric_cols = metrics(["n", "rmse", "mae", "bias"], features.label)
    return scored_df.groupBy(period_col, "n_train").agg(*metric_cols)
