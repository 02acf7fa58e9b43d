"""Data dictionary for airline on-time records."""

from typing import NamedTuple


class Field(NamedTuple):
    """A flight record field: its column name, CSV header and Spark type."""

    name: str
    header: str
    type: str = "int"
    forbidden: bool = False


# The 29 fields in file order. Forbidden fields are unknown at take-off, so using them in a forecast
# would leak the target. Clock times are local hhmm integers; durations and delays are in minutes.
FIELDS = (
    Field("flight_year", "Year"),
    Field("flight_month", "Month"),
    Field("day_of_month", "DayofMonth"),
    Field("day_of_week", "DayOfWeek"),
    Field("dep_time", "DepTime"),
    Field("crs_dep_time", "CRSDepTime"),
    Field("arr_time", "ArrTime", forbidden=True),
    Field("crs_arr_time", "CRSArrTime"),
    Field("unique_carrier", "UniqueCarrier", "string"),
    Field("flight_num", "FlightNum"),
    Field("tail_num", "TailNum", "string"),
    Field("actual_elapsed_time", "ActualElapsedTime", forbidden=True),
    Field("crs_elapsed_time", "CRSElapsedTime"),
    Field("air_time", "AirTime", forbidden=True),
    Field("arr_delay", "ArrDelay"),
    Field("dep_delay", "DepDelay"),
    Field("origin", "Origin", "string"),
    Field("dest", "Dest", "string"),
    Field("distance", "Distance"),
    Field("taxi_in", "TaxiIn", forbidden=True),
    Field("taxi_out", "TaxiOut"),
    Field("cancelled", "Cancelled"),
    Field("cancellation_code", "CancellationCode", "string"),
    Field("diverted", "Diverted", forbidden=True),
    Field("carrier_delay", "CarrierDelay", forbidden=True),
    Field("weather_delay", "WeatherDelay", forbidden=True),
    Field("nas_delay", "NASDelay", forbidden=True),
    Field("security_delay", "SecurityDelay", forbidden=True),
    Field("late_aircraft_delay", "LateAircraftDelay", forbidden=True),
)

KEY_COLUMN = "flight_id"
LABEL_COLUMN = "arr_delay"

FIELD_NAMES = tuple(field.name for field in FIELDS)
CSV_HEADER = ",".join(field.header for field in FIELDS)
FIELDS_DDL = ", ".join(f"{field.name} {field.type}" for field in FIELDS)

FORBIDDEN_FIELDS = tuple(field.name for field in FIELDS if field.forbidden)
ALLOWED_NUMERIC_FIELDS = tuple(
    f.name for f in FIELDS if f.type == "int" and not f.forbidden
)
ALLOWED_STRING_FIELDS = tuple(
    f.name for f in FIELDS if f.type == "string" and not f.forbidden
)

# Candidate numeric features. `cancelled` is excluded because labelled flights are never cancelled.
CANDIDATE_FEATURES = tuple(
    name for name in ALLOWED_NUMERIC_FIELDS if name not in (LABEL_COLUMN, "cancelled")
)

# Fields available from the timetable, well before departure.
TIMETABLE_FIELDS = (
    *(
        "flight_year",
        "flight_month",
        "day_of_month",
        "day_of_week",
        "crs_dep_time",
        "crs_arr_time",
    ),
    *("unique_carrier", "flight_num", "crs_elapsed_time", "origin", "dest", "distance"),
)
