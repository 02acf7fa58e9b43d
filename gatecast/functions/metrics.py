"""Aggregate expressions for regression metrics."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

REGRESSION_METRICS = ("n", "rmse", "mae", "r2", "explained_variance")
REGRESSION_METRICS_DDL = (
    "n bigint, rmse double, mae double, r2 double, explained_variance double"
)

_METRIC_FORMULAS = {
    "n": "count({error})",
    "rmse": "sqrt(avg({error} * {error}))",
    "mae": "avg(abs({error}))",
    "bias": "avg({error})",
    "r2": "if(min({y}) < max({y}), 1 - try_divide(avg({error} * {error}), var_pop({y})), NULL)",
    "explained_variance": "var_pop({p}) + pow(avg({error}), 2)",
}


def metrics(
    names: Sequence[str] = REGRESSION_METRICS,
    label_col: str = "label",
    prediction_col: str = "prediction",
) -> list[Column]:
    """Build aggregates for the named metrics, over rows with both a label and a prediction.

    If there are no such rows, ``n`` is 0 and the rest are null. ``r2`` is null for a constant
    label. ``explained_variance`` is the mean of (prediction - mean label)^2, in squared label
    units rather than a ratio. ``bias`` is the mean of prediction minus label.
    """
    y_true = f"if(`{prediction_col}` IS NULL, NULL, double(`{label_col}`))"
    y_pred = f"if(`{label_col}` IS NULL, NULL, double(`{prediction_col}`))"
    error = f"(double(`{prediction_col}`) - double(`{label_col}`))"
    return [
        expr(_METRIC_FORMULAS[name].format(y=y_true, p=y_pred, error=error)).alias(name)
        for name in names
    ]
