"""Forecast from timetable fields only, weeks before departure delays or taxi times are known."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from gatecast.dictionary import LABEL_COLUMN, TIMETABLE_FIELDS
from gatecast.models.features import Features
from gatecast.models.linear import LinearLearner
from gatecast.models.mean_encoding import FOLD_COL, TargetEncoder
from gatecast.operators.split import TUNING_BUCKET, is_train_row

TARGET_ENCODING = TargetEncoder(
    {
        "unique_carrier": ["unique_carrier"],
        "origin": ["origin"],
        "dest": ["dest"],
        "route": ["origin", "dest"],
        "flight_month": ["flight_month"],
        "day_of_week": ["day_of_week"],
        "hour": ["floor(crs_dep_time / 100)"],
    }
)


def with_folds(
    bucketed_df: DataFrame, encoder: TargetEncoder = TARGET_ENCODING
) -> DataFrame:
    """Assign a ``fold`` to each training row. Test rows get null."""
    return bucketed_df.withColumn(
        FOLD_COL, when(is_train_row(), col(TUNING_BUCKET) % encoder.folds)
    )


def fit_timetable_model(
    df: DataFrame,
    encoder: TargetEncoder = TARGET_ENCODING,
    learner: LinearLearner = LinearLearner(),
) -> PipelineModel:
    """Fit a target encoding and linear regression pipeline on the rows that have a ``fold``.

    Only timetable fields are available, so encoding any other field raises an error. The model
    scores every flight, using out-of-fold encodings for those that have a fold.
    """
    timetable_columns = (name for name in TIMETABLE_FIELDS if name in df.columns)
    train_df = df.select(
        *timetable_columns, col(LABEL_COLUMN).alias("_label"), FOLD_COL
    ).dropna(subset=FOLD_COL)
    encoder_model = encoder.fit(train_df, "_label")
    features = Features(encoder.columns, label="_label", optional_codes=True)
    return PipelineModel(
        [encoder_model, learner.fit(encoder_model.transform(train_df), features)]
    )
