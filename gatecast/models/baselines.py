"""Simple baseline predictors to compare a model against."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, struct

from gatecast.dictionary import LABEL_COLUMN
from gatecast.functions.metrics import metrics
from gatecast.models.features import NUMERIC_FEATURES
from gatecast.models.grouped import build_ridge_columns
from gatecast.operators.frames import unpivot_aggregates
from gatecast.operators.joins import lookup_join
from gatecast.storage.shared import checkpoint

_ROUTE_COLUMNS = ["origin", "dest"]


def compare_with_baselines(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Return the test error of each ``method``, fitting all in one pass over the training data.

    ``train_mean`` always predicts the mean delay, and ``carry_over`` predicts the departure delay.
    ``route_carry_over`` adds the route's mean change in delay after departure, falling back to the
    global mean for unseen routes. ``linear`` is a ridge model on departure delay and taxi-out time.
    """
    ridge = build_ridge_columns(NUMERIC_FEATURES)
    moments = col("moments")
    by_route = train_df.filter(NUMERIC_FEATURES.complete()).groupBy(_ROUTE_COLUMNS)
    route_moments_df = checkpoint(by_route.agg(ridge.moments().alias("moments")))
    mean_delay = ridge.mean(moments, LABEL_COLUMN)
    delay_change = (mean_delay - ridge.mean(moments, "dep_delay")).alias("lost")

    global_moments_df = route_moments_df.agg(ridge.merge(moments).alias("moments"))
    global_mean, global_delay_change, model = global_moments_df.select(
        mean_delay, delay_change, ridge.fit(moments)
    ).first()
    joined_df = lookup_join(
        test_df.filter(NUMERIC_FEATURES.complete()),
        route_moments_df.select(*_ROUTE_COLUMNS, delay_change),
        _ROUTE_COLUMNS,
        "left",
    )
    predictions = {
        "train_mean": lit(global_mean).cast("double"),
        "carry_over": col("dep_delay"),
        "route_carry_over": col("dep_delay")
        + coalesce("lost", lit(global_delay_change)),
        "linear": ridge.predict(ridge.literal(model)),
    }
    metric_structs = (
        struct(
            lit(method).alias("method"),
            count("*").alias("n"),
            *metrics(["rmse", "mae"], LABEL_COLUMN, method),
        )
        for method in predictions
    )
    return unpivot_aggregates(joined_df.withColumns(predictions), metric_structs)
