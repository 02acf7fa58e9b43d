"""Input datasets and models shared by the reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, length, lit

from gatecast.models.features import NUMERIC_FEATURES
from gatecast.models.linear import LinearLearner, LinearModel
from gatecast.operators.evaluation import score
from gatecast.operators.split import assign_buckets, is_train_row
from gatecast.sources.csv import CsvLines
from gatecast.sources.tables import read_table, table_path


def flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flights")


def get_csv_lines_path(data_dir: str) -> str:
    """Return the path of the raw CSV lines table, which jobs accept in place of the CSV files."""
    return table_path(data_dir, "flight_lines")


def load_csv_lines(spark: SparkSession, data_dir: str) -> CsvLines:
    return CsvLines.open(spark, get_csv_lines_path(data_dir))


def route() -> Column:
    """Concatenate origin and destination into a key, length-prefixed to avoid collisions."""
    return concat(length("origin").cast("string"), lit(":"), "origin", "dest")


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flights with a non-null arrival delay, with their split buckets assigned."""
    return assign_buckets(flights(spark, data_dir).filter(NUMERIC_FEATURES.labelled()))


def load_train_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled(spark, data_dir).filter(is_train_row())


def held_out(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled(spark, data_dir).filter(~is_train_row())


def fit_ridge_model(spark: SparkSession, data_dir: str) -> LinearModel:
    """Fit the default ridge model on the training set, using departure delay and taxi-out time."""
    return LinearLearner().fit(load_train_set(spark, data_dir), NUMERIC_FEATURES)


def score_ridge_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with the default ridge model."""
    return score(
        fit_ridge_model(spark, data_dir),
        held_out(spark, data_dir),
        NUMERIC_FEATURES.label,
    )
