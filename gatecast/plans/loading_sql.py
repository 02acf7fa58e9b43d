"""DuckDB SQL equivalents of the ingestion plans."""

from gatecast.dictionary import FIELDS, CSV_HEADER
from gatecast.plans.inputs_sql import (
    LATEST_REVISIONS_CTE,
    RECORDS_CTE,
    finite_number_sql,
    number,
)
from gatecast.sources.csv import NULL_MARKERS


def _parse_integer_sql(expr: str, data_type: str = "INT", padding: str = " *") -> str:
    is_integer = f"regexp_full_match({expr}, '{padding}[+-]?[0-9]+{padding}')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST(trim({expr}) AS {data_type}) END"


def _typed(position: int, data_type: str) -> str:
    expr = f"f[{position}]"
    return (
        _parse_integer_sql(expr)
        if data_type == "int"
        else f"nullif(nullif({expr}, ''), 'NA')"
    )


def _infer_type_sql(is_present: str) -> str:
    return f"""
        CASE WHEN count(*) FILTER ({is_present}) = 0 THEN 'string'
            WHEN bool_and(is_int) FILTER ({is_present}) THEN 'int'
            WHEN bool_and(is_bigint) FILTER ({is_present}) THEN 'bigint'
            WHEN bool_and(is_double) FILTER ({is_present}) THEN 'double'
            ELSE 'string' END"""


CSV_COLUMN_TYPES = f"""
    WITH {RECORDS_CTE},
    columns AS (
        SELECT i::INT AS column_no, string_split('{CSV_HEADER}', ',')[i] AS column_name
        FROM range(1, 30) AS t(i)
    ),
    cells AS (
        SELECT column_name, column_no, f[column_no] AS v,
            {_parse_integer_sql("v", "INT", "")} IS NOT NULL AS is_int,
            {_parse_integer_sql("v", "BIGINT", "")} IS NOT NULL AS is_bigint,
            {number("v")} IS NOT NULL AS is_double
        FROM columns LEFT JOIN records ON true
    )
    SELECT column_name, column_no, {_infer_type_sql("v <> ''")} AS type_as_read,
        {_infer_type_sql("v NOT IN ('', 'NA')")} AS type_with_na
    FROM cells GROUP BY column_name, column_no"""

VALUES_BY_KIND = f"""
    WITH {RECORDS_CTE},
    columns AS (SELECT i, string_split('{CSV_HEADER}', ',')[i] AS column_name FROM range(1, 30) t(i)),
    cells AS (
        SELECT column_name, line, coalesce(f[i], '') AS v, v IN {NULL_MARKERS} AS marked,
            v = '' OR marked AS missing, {finite_number_sql("v")} AS x
        FROM columns LEFT JOIN records ON true
    )
    SELECT column_name, count(line) FILTER (missing) AS n_missing,
        count(*) FILTER (marked) AS n_marked, count(x) AS n_number,
        count(*) FILTER (NOT missing AND x IS NULL) AS n_text, avg(x) AS mean
    FROM cells GROUP BY column_name"""

TYPED_RECORDS = f"""
    WITH {RECORDS_CTE}
    SELECT line_id,
        {", ".join(f"{_typed(i, f.type)} AS {f.name}" for i, f in enumerate(FIELDS, 1))}
    FROM records"""

CAST_NUMBERS = f"""
    WITH {RECORDS_CTE}
    SELECT line_id, {number("f[15]")} AS delay_output_var, {number("f[16]")} AS dep_delay_double,
        {number("f[21]")} AS taxi_out_double
    FROM records"""

_ANY_UNPARSEABLE = " OR ".join(
    f"(f[{i}] NOT IN ('', 'NA') AND {_parse_integer_sql(f'f[{i}]')} IS NULL)"
    for i, field in enumerate(FIELDS, 1)
    if field.type == "int"
)

LINE_COUNTS_BY_STATUS = f"""
    SELECT file_name, count(*) AS n_lines,
        count(*) FILTER (verdict = 'skipped') AS skipped,
        count(*) FILTER (verdict = 'bad_shape') AS bad_shape,
        count(*) FILTER (verdict = 'bad_number') AS bad_number,
        count(*) FILTER (verdict = 'loaded') AS loaded,
        count(*) FILTER (verdict = 'loaded' AND f[15] NOT IN ('', 'NA')) AS labelled
    FROM (
        SELECT *,
            CASE WHEN line = '{CSV_HEADER}' OR trim(line, ' ') = '' THEN 'skipped'
                WHEN len(f) <> 29 THEN 'bad_shape'
                WHEN {_ANY_UNPARSEABLE} THEN 'bad_number'
                ELSE 'loaded' END AS verdict
        FROM (SELECT *, string_split(line, ',') AS f FROM flight_lines)
    )
    GROUP BY file_name"""

REVISED_FLIGHTS = f"WITH {LATEST_REVISIONS_CTE} SELECT * FROM revised"

_VALIDATION_RULES = {
    "year": "flight_year BETWEEN 1987 AND 2008",
    "date": "CASE WHEN flight_year::BIGINT + flight_month + day_of_month IS NOT NULL "
    "THEN day IS NOT NULL END",
    "weekday": "day_of_week = isodow(day)",
    **{
        time_col: f"{time_col} BETWEEN 0 AND 2400 AND {time_col} % 100 < 60"
        for time_col in ("dep_time", "crs_dep_time", "arr_time", "crs_arr_time")
    },
    "cancelled": "cancelled IN (0, 1)",
    "diverted": "diverted IN (0, 1)",
    "cancellation_code": "cancellation_code IN ('A', 'B', 'C', 'D')",
    **{
        airport_col: f"CASE WHEN {airport_col} IS NOT NULL THEN {airport_col} IN (SELECT airport_code FROM airports) END"
        for airport_col in ("origin", "dest")
    },
    "taxi_out": "taxi_out >= 0",
    "cancelled_with_label": "CASE WHEN arr_delay IS NOT NULL THEN cancelled <> 1 END",
}

RULE_VIOLATIONS = """
    WITH dated AS (
        SELECT *,
            CASE WHEN flight_year BETWEEN 1 AND 9999
                THEN try(make_date(flight_year, flight_month, day_of_month)) END AS day
        FROM flights
    )""" + " UNION ALL ".join(
    f"""
    SELECT '{rule}' AS rule, count(kept) AS checked, count(*) FILTER (NOT kept) AS broken
    FROM (SELECT {predicate} AS kept FROM dated)"""
    for rule, predicate in _VALIDATION_RULES.items()
)
