"""Data quality checks against the flight data dictionary, and counts of dropped rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    struct,
    weekday,
    when,
)

from gatecast.functions.time import calendar_date, is_valid_hhmm
from gatecast.operators.frames import all_not_null, unpivot_aggregates
from gatecast.operators.joins import lookup_join
from gatecast.storage.shared import checkpoint

FIRST_YEAR, LAST_YEAR = 1987, 2008

# Carrier, weather, national air system, security.
CANCELLATION_CODES = ("A", "B", "C", "D")

_TIME_COLUMNS = ("dep_time", "crs_dep_time", "arr_time", "crs_arr_time")
_AIRPORT_COLUMNS = ("origin", "dest")
_DATE_COLUMNS = ("flight_year", "flight_month", "day_of_month")


def check_quality_rules(flights_df: DataFrame, airports_df: DataFrame) -> DataFrame:
    """Return ``flight_id`` and a column per rule: true if passed, false if failed, null if skipped.

    A rule is evaluated only for records in which all of its input fields are present.
    """
    for role in _AIRPORT_COLUMNS:
        lookup_df = airports_df.select(
            col("airport_code").alias(role), lit(True).alias(f"_{role}")
        )
        flights_df = lookup_join(flights_df, lookup_df, [role], "left")
    date = col("_date")
    label = col("arr_delay")
    cancelled = col("cancelled")
    rules = {
        "year": col("flight_year").between(FIRST_YEAR, LAST_YEAR),
        "date": when(all_not_null(_DATE_COLUMNS), date.isNotNull()),
        "weekday": col("day_of_week") == weekday(date) + 1,
        **{time_col: is_valid_hhmm(col(time_col)) for time_col in _TIME_COLUMNS},
        **{flag: col(flag).isin(0, 1) for flag in ("cancelled", "diverted")},
        "cancellation_code": col("cancellation_code").isin(*CANCELLATION_CODES),
        **{
            role: when(all_not_null([role]), all_not_null([f"_{role}"]))
            for role in _AIRPORT_COLUMNS
        },
        "taxi_out": col("taxi_out") >= 0,
        "cancelled_with_label": when(label.isNotNull(), cancelled != 1),
    }
    dated_df = flights_df.withColumn("_date", calendar_date(*map(col, _DATE_COLUMNS)))
    return dated_df.select(
        "flight_id", *(passed.alias(rule) for rule, passed in rules.items())
    )


def audit(flights_df: DataFrame, airports_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return per-rule counts and the records that violate a rule, computed in a single scan.

    The counts have columns ``rule``, ``checked`` and ``broken``; the violations have ``flight_id``
    and ``broken_rules``. Valid records are aggregated into a few count rows up front.
    """
    checks_df = check_quality_rules(flights_df, airports_df)
    rules = checks_df.columns[1:]
    invalid_flight_id = when(~least(*rules), col("flight_id")).alias("flight_id")
    counts_df = checkpoint(
        checks_df.groupBy(invalid_flight_id, *rules).agg(count("*").alias("n"))
    )

    def count_records(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("n"))), lit(0))

    rule_counts = (
        struct(
            lit(rule).alias("rule"),
            count_records(col(rule).isNotNull()).alias("checked"),
            count_records(~col(rule)).alias("broken"),
        )
        for rule in rules
    )
    failed_rules = array_compact(array(*(when(~col(rule), rule) for rule in rules)))
    violations_df = counts_df.dropna(subset="flight_id").select(
        "flight_id", failed_rules.alias("broken_rules")
    )
    return unpivot_aggregates(counts_df, rule_counts), violations_df


def count_rows_by_drop_reason(flights_df: DataFrame, group_col: str) -> DataFrame:
    """Count each group's flights by the first reason they would be dropped from training."""
    missing_label = col("arr_delay").isNull()
    reasons = {
        "no_label_cancelled": missing_label & (col("cancelled") == 1),
        "no_label_diverted": missing_label & (col("diverted") == 1),
        "no_label_other": missing_label,
        "no_feature": ~all_not_null(["dep_delay", "taxi_out"]),
        "no_airport": ~all_not_null(_AIRPORT_COLUMNS),
        "complete": lit(True),
    }
    first_reason = coalesce(
        *(when(condition, reason) for reason, condition in reasons.items())
    )
    counts = (count_if(col("_reason") == reason).alias(reason) for reason in reasons)
    grouped = flights_df.withColumn("_reason", first_reason).groupBy(group_col)
    return grouped.agg(count("*").alias("n_flights"), *counts)


def flag_unknown_categories(
    df: DataFrame, vocabulary_df: DataFrame, roles: Sequence[str]
) -> DataFrame:
    """Add ``unknown``, an array of the row's ``(role, code)`` pairs not in ``vocabulary_df``.

    Null codes count as unknown.
    """
    unknown_pairs = []
    for role in roles:
        lookup_df = vocabulary_df.filter(col("role") == role)
        lookup_df = lookup_df.select(
            col("code").alias(role), lit(True).alias(f"_{role}")
        )
        df = lookup_join(df, lookup_df, [role], "left")
        pair = struct(lit(role).alias("role"), col(role).alias("code"))
        unknown_pairs.append(when(col(f"_{role}").isNull(), pair))
    flagged_df = df.withColumn("unknown", array_compact(array(*unknown_pairs)))
    return flagged_df.drop(*(f"_{role}" for role in roles))


def count_unknown_category_drops(
    df: DataFrame, vocabulary_df: DataFrame, roles: Sequence[str]
) -> DataFrame:
    """Count dropped rows as ``lost``, by the ``role`` and ``code`` of their first unknown value."""
    combinations_df = df.groupBy(*roles).agg(count("*").alias("lost"))
    flagged_df = flag_unknown_categories(combinations_df, vocabulary_df, roles)
    first_unknown_df = flagged_df.select(inline(F.slice("unknown", 1, 1)), "lost")
    return first_unknown_df.groupBy("role", "code").agg(F.sum("lost").alias("lost"))
