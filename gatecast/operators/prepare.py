"""Transform flight records into model training data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StringType

from gatecast.dictionary import FORBIDDEN_FIELDS
from gatecast.functions.numbers import finite_or_null, parse_number
from gatecast.operators.frames import with_columns_no_pushdown

MODEL_LABEL = "delay_output_var"

# Maps each double column of the model table to its source column.
CASTS = {
    MODEL_LABEL: "arr_delay",
    "dep_delay_double": "dep_delay",
    "taxi_out_double": "taxi_out",
}

# Non-leaking columns that are excluded from the model table, grouped by reason.
UNUSED_COLUMNS_BY_REASON = {
    "replaced by a cast": ("dep_delay", "taxi_out"),
    "uninformative": ("unique_carrier", "tail_num", "cancellation_code"),
    "redundant": ("dep_time", "crs_arr_time", "crs_elapsed_time"),
    "weak": (
        "flight_year",
        "flight_month",
        "day_of_month",
        "day_of_week",
        "crs_dep_time",
        "flight_num",
        "distance",
    ),
}
_UNUSED_COLUMNS = tuple(
    name for names in UNUSED_COLUMNS_BY_REASON.values() for name in names
)


def cast_numeric(df: DataFrame, casts: Mapping[str, str] = CASTS) -> DataFrame:
    """Add a double column for each entry in ``casts``. Non-numeric strings become null."""
    if all(df.schema[source].dataType != StringType() for source in casts.values()):
        return df.withColumns(
            {name: col(c).cast("double") for name, c in casts.items()}
        )
    parsed = {name: parse_number(col(c).cast("string")) for name, c in casts.items()}
    return with_columns_no_pushdown(df, parsed)


def drop_leakage_columns(
    df: DataFrame, columns: Sequence[str] = FORBIDDEN_FIELDS
) -> DataFrame:
    """Drop the columns that are unknown at take-off, if present."""
    return df.drop(*columns)


def drop_unused_features(
    df: DataFrame, columns: Sequence[str] = _UNUSED_COLUMNS
) -> DataFrame:
    """Drop the non-leaking columns that add no predictive value, if present."""
    return df.drop(*columns)


def filter_labelled(df: DataFrame, label: str = MODEL_LABEL) -> DataFrame:
    """Keep rows with a non-null label, regardless of their ``cancelled`` flag."""
    return df.filter(col(label).isNotNull())


def build_model_table(flights: DataFrame) -> DataFrame:
    """Cast numeric columns, drop leakage and unused columns, and keep the labelled rows."""
    return filter_labelled(
        drop_unused_features(drop_leakage_columns(cast_numeric(flights)))
    )


def build_finite_model_table(flights: DataFrame) -> DataFrame:
    """Build the model table from raw strings, also treating NaN and infinite values as missing."""
    model_df = build_model_table(flights)
    return filter_labelled(
        model_df.withColumns({name: finite_or_null(col(name)) for name in CASTS})
    )


def to_training_schema(model_df: DataFrame) -> DataFrame:
    """Rename cast columns to their source names, so trained models can score live departures."""
    return model_df.drop(*CASTS.values()).withColumnsRenamed(CASTS)
