"""Date and time expressions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    last_day,
    lit,
    make_date,
    pmod,
    unix_micros,
    when,
)

MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    micros = unix_micros(timestamp)
    days = (micros - pmod(micros, lit(_MICROS_PER_DAY))) / _MICROS_PER_DAY
    return date_from_unix_date(F.round(days).cast("int"))


def calendar_date(year: Column, month: Column, day: Column) -> Column:
    """Build a Gregorian date from its parts; null if invalid or outside the years 1 to 9999."""
    is_valid_year_month = year.between(1, 9999) & month.between(1, 12)
    days_in_month = dayofmonth(last_day(make_date(year, month, lit(1))))
    return when(
        is_valid_year_month,
        when(day.between(1, days_in_month), make_date(year, month, day)),
    )


def is_valid_hhmm(hhmm: Column) -> Column:
    """Check whether an hhmm integer is a valid time of day, accepting 2400 as midnight."""
    return hhmm.between(0, 2400) & (hhmm % 100 < 60)
