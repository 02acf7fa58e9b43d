"""Train and save a model, and run batch inference on new departures."""

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from gatecast.dictionary import KEY_COLUMN
from gatecast.models.extras import CategoricalEffectsModel
from gatecast.models.features import AIRPORT_FEATURES, Features
from gatecast.models.linear import LinearLearner, LinearModel, predict
from gatecast.storage.models import ModelStore
from gatecast.storage.tables import KeyedTable


def train_on_history(
    flights_df: DataFrame, model_dir: str, features: Features = AIRPORT_FEATURES
) -> str:
    """Fit the linear model on all flights, save it with its vocabularies and return its version."""
    return ModelStore(flights_df.sparkSession, model_dir).save(
        LinearLearner().fit(flights_df, features)
    )


def forecast_delays(
    model: Transformer, departures_df: DataFrame, features: Features = AIRPORT_FEATURES
) -> DataFrame:
    """Return one row per departed flight with its ``status`` and, if scored, its ``prediction``.

    The status is ``missing_feature``, ``unknown_airport`` or ``scored``, so no flight is silently
    dropped. Unseen values of other categorical features are also reported as ``unknown_airport``.
    A linear model supplies its own feature columns; for other models, ``features`` must list them.
    """
    first_stage, *later_stages = (
        model.stages if isinstance(model, PipelineModel) else [model]
    )
    if isinstance(first_stage, LinearModel):
        features = Features(tuple(first_stage.slopes), tuple(first_stage.effects))
    extra_cols = (
        c
        for s in later_stages
        if isinstance(s, CategoricalEffectsModel)
        for c in s.getOrDefault("extras")
    )
    flights_df = departures_df.select(
        KEY_COLUMN, *features.columns, *extra_cols
    ).distinct()
    if isinstance(model, LinearModel):
        scored_df = predict(flights_df, {"prediction": model})
    else:
        scored_df = flights_df.join(
            model.transform(flights_df).select(KEY_COLUMN, "prediction"),
            KEY_COLUMN,
            "left",
        )
    status = (
        when(col("prediction").isNotNull(), "scored")
        .when(features.has_numbers(), "unknown_airport")
        .otherwise("missing_feature")
    )
    return scored_df.select(KEY_COLUMN, status.alias("status"), "prediction")


def write_forecasts(
    model: Transformer, departures_df: DataFrame, out_dir: str
) -> DataFrame:
    """Upsert forecasts by flight id, so reruns are idempotent, and return the full table."""
    table = KeyedTable(departures_df.sparkSession, out_dir, [KEY_COLUMN])
    table.upsert(forecast_delays(model, departures_df))
    return table.read()
