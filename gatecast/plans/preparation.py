"""Training data preparation plans: column and row filtering, splitting, and feature encoding."""

from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from gatecast.dictionary import KEY_COLUMN, LABEL_COLUMN
from gatecast.models import encoding
from gatecast.models.encoding import FEATURES_COL
from gatecast.models.features import AIRPORT_FEATURES, NUMERIC_FEATURES
from gatecast.operators import audit, prepare, split
from gatecast.operators.recent_delays import compute_recent_delays
from gatecast.plans import inputs
from gatecast.sources.tables import read_table
from gatecast.storage.shared import checkpoint, resolve_output_dir
from gatecast.storage.tables import overwrite_table

_AIRPORT_COLUMNS = AIRPORT_FEATURES.categorical


def allowed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flights without the ten leakage columns, which are unknown at take-off."""
    return prepare.drop_leakage_columns(inputs.flights(spark, data_dir))


def drop_forbidden_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the flights to the exploration table without the leakage columns."""
    output_dir = resolve_output_dir(spark, out_dir, "exploration-table")
    return overwrite_table(allowed_columns(spark, data_dir), output_dir)


def prune_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the model table's columns for all flights, including unlabelled ones."""
    return prepare.drop_unused_features(
        prepare.cast_numeric(allowed_columns(spark, data_dir))
    )


def labelled_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flights with a non-null arrival delay, without the leakage columns."""
    return prepare.filter_labelled(allowed_columns(spark, data_dir), LABEL_COLUMN)


def model_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the model table with the label and features of each labelled flight."""
    model_df = prepare.build_model_table(inputs.flights(spark, data_dir))
    return overwrite_table(model_df, resolve_output_dir(spark, out_dir, "model-table"))


def row_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flights excluded from modelling, by year and first matching drop reason."""
    return audit.count_rows_by_drop_reason(
        inputs.flights(spark, data_dir), "flight_year"
    )


def train_test_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the model table partitioned by train/test split, and return the split assignments."""
    model_df = prepare.build_model_table(inputs.flights(spark, data_dir))
    split_df = split.add_split_labels(split.assign_buckets(model_df))
    stored_df = overwrite_table(
        split_df, resolve_output_dir(spark, out_dir, "split"), partition_by=["side"]
    )
    return stored_df.select(KEY_COLUMN, "side", "tuning_side")


def airport_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Index origins and destinations by training frequency, and save the mapping for scoring."""
    counts_df = encoding.count_categories(
        inputs.load_train_set(spark, data_dir), _AIRPORT_COLUMNS
    )
    return overwrite_table(
        encoding.assign_category_indexes(counts_df),
        resolve_output_dir(spark, out_dir, "airport-index"),
    )


def indexed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airport codes and category indexes of labelled flights with known airports."""
    labelled_df = inputs.labelled(spark, data_dir)
    stages = encoding.build_index_stages(
        encoding.fit_vocabularies(
            labelled_df.filter(split.is_train_row()), AIRPORT_FEATURES
        )
    )
    indexed_df = Pipeline(stages=stages).fit(labelled_df).transform(labelled_df)
    return indexed_df.select(
        KEY_COLUMN,
        *_AIRPORT_COLUMNS,
        *(col(f"{airport_col}_index").cast("int") for airport_col in _AIRPORT_COLUMNS),
    )


def one_hot_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each one-hot vector's active index and size for labelled flights with known airports."""
    labelled_df = inputs.labelled(spark, data_dir)
    stages = encoding.build_one_hot_stages(
        encoding.fit_vocabularies(
            labelled_df.filter(split.is_train_row()), AIRPORT_FEATURES
        )
    )
    output_cols = []
    for airport_col in _AIRPORT_COLUMNS:
        active_index = encoding.non_zero_entries(f"{airport_col}_vector")[0]["slot"]
        size = encoding.vector_size(f"{airport_col}_vector")
        output_cols += [
            active_index.alias(f"{airport_col}_slot"),
            size.alias(f"{airport_col}_size"),
        ]
    return (
        Pipeline(stages=stages)
        .fit(labelled_df)
        .transform(labelled_df)
        .select(KEY_COLUMN, *output_cols)
    )


def assemble_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and a vector of departure delay and taxi-out time, where none is null."""
    labelled_df = inputs.labelled(spark, data_dir)
    encoded_df = encoding.fit_encoder(labelled_df, NUMERIC_FEATURES).transform(
        labelled_df
    )
    label = col(LABEL_COLUMN).cast("double").alias("label")
    return encoded_df.select(
        KEY_COLUMN, label, vector_to_array(col(FEATURES_COL)).alias(FEATURES_COL)
    )


def assemble_airport_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's non-zero vector entries: origin, destination, then numeric features."""
    labelled_df = inputs.labelled(spark, data_dir)
    encoded_df = encoding.fit_encoder(
        labelled_df.filter(split.is_train_row()), AIRPORT_FEATURES
    ).transform(labelled_df)
    size = encoding.vector_size(FEATURES_COL).alias("vector_size")
    return encoded_df.select(
        KEY_COLUMN, inline(encoding.non_zero_entries(FEATURES_COL)), size
    )


def unseen_airport_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the test flights an airport model drops for each code not seen in training."""
    known_airports_df = checkpoint(
        encoding.count_categories(
            inputs.load_train_set(spark, data_dir), _AIRPORT_COLUMNS
        )
    )
    scorable_df = inputs.held_out(spark, data_dir).filter(NUMERIC_FEATURES.complete())
    return audit.count_unknown_category_drops(
        scorable_df, known_airports_df, _AIRPORT_COLUMNS
    )


def delays_known_at_takeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing three-hour delays at each live flight's two airports, as of take-off."""
    feeds = (read_table(spark, data_dir, name) for name in ("departures", "arrivals"))
    return compute_recent_delays(*feeds)
