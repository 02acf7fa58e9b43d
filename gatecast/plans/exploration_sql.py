"""The exploration reports in DuckDB SQL."""

from gatecast.dictionary import (
    ALLOWED_NUMERIC_FIELDS,
    ALLOWED_STRING_FIELDS,
    CANDIDATE_FEATURES,
    FIELDS,
)
from gatecast.plans.exploration import SCREENING_ORDER
from gatecast.plans.inputs_sql import RECORDS_CTE, finite_number_sql
from gatecast.plans.preparation_sql import ALLOWED_COLUMNS


def _build_trend_sql(source: str) -> str:
    return f"""
    SELECT count(*) AS n,
        CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
        CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
        min(x)::DOUBLE AS x_min, max(x)::DOUBLE AS x_max
    FROM ({source}) WHERE x IS NOT NULL AND y IS NOT NULL"""


def _build_correlation_sql(a: str, b: str) -> str:
    return (
        f"CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END"
    )


def _build_grouped_correlations_sql(group_col: str) -> str:
    return f"""
    WITH cells AS (
        UNPIVOT (SELECT flight_id, {group_col} AS part, {", ".join(ALLOWED_NUMERIC_FIELDS)} FROM flights)
        ON COLUMNS(* EXCLUDE (flight_id, part)) INTO NAME col VALUE v
    ),
    wanted AS (
        SELECT *, unnest({list(ALLOWED_NUMERIC_FIELDS)}) AS col_b
        FROM (
            SELECT *, unnest({list(ALLOWED_NUMERIC_FIELDS)}) AS col_a
            FROM (SELECT DISTINCT {group_col} FROM flights)
        )
    ),
    found AS (
        SELECT a.part, a.col AS a, b.col AS b, count(*) AS n, {_build_correlation_sql("a.v", "b.v")} AS r
        FROM cells a JOIN cells b USING (flight_id) GROUP BY 1, 2, 3
    )
    SELECT {group_col}, col_a, col_b, coalesce(n, 0) AS n, r
    FROM wanted LEFT JOIN found ON part IS NOT DISTINCT FROM {group_col} AND a = col_a AND b = col_b"""


TREND_LINE = _build_trend_sql("SELECT arr_delay AS x, distance AS y FROM flights")

TREND_LINE_FROM_CSV = f"WITH {RECORDS_CTE}" + _build_trend_sql(
    f"SELECT {finite_number_sql('f[15]')} AS x, {finite_number_sql('f[19]')} AS y FROM records"
)

FIRST_ROWS = f"{ALLOWED_COLUMNS} ORDER BY flight_id LIMIT 5"

TABLE_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{field.name}' AS column_name, {position} AS column_no, '{field.type}' AS data_type,
        count(*) AS n_rows, count({field.name}) AS non_null
    FROM flights"""
    for position, field in enumerate(
        (field for field in FIELDS if not field.forbidden), 1
    )
)

NUMERIC_SUMMARY = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS sd,
        min(v) AS minimum, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
        quantile_cont(v, 0.75) AS q3, max(v) AS maximum
    FROM (SELECT {name}::DOUBLE AS v FROM flights)""" for name in ALLOWED_NUMERIC_FIELDS
)

CORRELATIONS = f"""
    WITH cells AS (
        UNPIVOT (SELECT flight_id, {", ".join(ALLOWED_NUMERIC_FIELDS)} FROM flights)
        ON COLUMNS(* EXCLUDE (flight_id)) INTO NAME col VALUE v
    ),
    names AS (SELECT unnest({list(ALLOWED_NUMERIC_FIELDS)}) AS name),
    found AS (
        SELECT a.col AS col_a, b.col AS col_b, count(*) AS n, {_build_correlation_sql("a.v", "b.v")} AS r
        FROM cells a JOIN cells b USING (flight_id) GROUP BY 1, 2
    )
    SELECT a.name AS col_a, b.name AS col_b, coalesce(n, 0) AS n, r
    FROM names a JOIN names b ON true LEFT JOIN found ON col_a = a.name AND col_b = b.name"""

CORRELATIONS_BY_CARRIER = _build_grouped_correlations_sql("unique_carrier")

CORRELATIONS_BY_YEAR = " UNION ALL ".join(
    f"""
    SELECT flight_year, '{name}' AS column_name, count(x) AS n, {_build_correlation_sql("x", "y")} AS r,
        (
            SELECT {_build_correlation_sql(name, "arr_delay")} FROM flights
            WHERE {name} IS NOT NULL AND arr_delay IS NOT NULL
        ) AS overall_r,
        coalesce(abs(r) < 0.1, true) AS weak
    FROM (
        SELECT flight_year, if(arr_delay IS NULL, NULL, {name}) AS x,
            if({name} IS NULL, NULL, arr_delay) AS y
        FROM flights
    )
    GROUP BY flight_year"""
    for name in ALLOWED_NUMERIC_FIELDS
    if name not in ("arr_delay", "flight_year")
)

RANK_CORRELATIONS = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS n, {_build_correlation_sql("x", "y")} AS rho
    FROM (
        SELECT rank() OVER (ORDER BY {name}) + count(*) OVER (PARTITION BY {name}) / 2 AS x,
            rank() OVER (ORDER BY arr_delay) + count(*) OVER (PARTITION BY arr_delay) / 2 AS y
        FROM flights WHERE {name} IS NOT NULL AND arr_delay IS NOT NULL
    )""" for name in CANDIDATE_FEATURES)

FEATURE_VERDICTS = f"""
    WITH matrix AS ({CORRELATIONS}),
    candidates AS (
        SELECT unnest({list(SCREENING_ORDER)}) AS name,
            unnest(range({len(SCREENING_ORDER)})) AS place
    ),
    facts AS (
        SELECT name,
            (SELECT r IS NULL FROM matrix WHERE col_a = name AND col_b = name) AS is_constant,
            (SELECT r FROM matrix WHERE col_a = name AND col_b = 'arr_delay') AS label_r,
            (
                SELECT arg_min(e.name, e.place) FROM candidates e JOIN matrix ON col_b = e.name
                WHERE col_a = c.name AND e.place < c.place AND abs(r) >= 0.9
            ) AS twin
        FROM candidates c
    )
    SELECT name AS column_name,
        CASE WHEN is_constant THEN 'constant' WHEN twin IS NOT NULL THEN 'redundant'
            WHEN abs(label_r) >= 0.1 THEN 'kept' ELSE 'weak' END AS verdict,
        twin, label_r
    FROM facts""" + "".join(
    f"""
    UNION ALL
    SELECT '{name}', CASE WHEN count(DISTINCT {name}) > 1 THEN 'kept' ELSE 'constant' END,
        NULL, NULL
    FROM flights""" for name in ALLOWED_STRING_FIELDS
)

FEATURE_VERDICTS_BY_YEAR = f"""
    WITH matrix AS (
        SELECT *, list_position({list(SCREENING_ORDER)}, col_a) AS place_a,
            list_position({list(SCREENING_ORDER)}, col_b) AS place_b
        FROM ({_build_grouped_correlations_sql("flight_year")})
    ),
    facts AS (
        SELECT flight_year, col_a, bool_or(col_a = col_b AND r IS NULL) AS is_constant,
            max(r) FILTER (col_b = 'arr_delay') AS label_r,
            arg_min(col_b, place_b) FILTER (place_b < place_a AND abs(r) >= 0.9) AS twin
        FROM matrix WHERE place_a IS NOT NULL GROUP BY 1, 2
    )
    SELECT flight_year, col_a AS column_name,
        CASE WHEN is_constant THEN 'constant' WHEN twin IS NOT NULL THEN 'redundant'
            WHEN abs(label_r) >= 0.1 THEN 'kept' ELSE 'weak' END AS verdict,
        twin, label_r
    FROM facts""" + "".join(
    f"""
    UNION ALL
    SELECT flight_year, '{name}', if(count(DISTINCT {name}) > 1, 'kept', 'constant'), NULL, NULL
    FROM flights GROUP BY flight_year""" for name in ALLOWED_STRING_FIELDS
)

_CATEGORY_EXPRESSIONS = {
    **{
        name: name
        for name in ("unique_carrier", "tail_num", "origin", "dest", "flight_num")
    },
    **{name: name for name in ("flight_month", "day_of_week")},
    "route": "CASE WHEN origin IS NOT NULL AND dest IS NOT NULL THEN [origin, dest] END",
}

VARIANCE_BY_CATEGORY = " UNION ALL ".join(f"""
    SELECT '{name}' AS category, count(*) AS n, count(DISTINCT level) AS levels,
        CASE WHEN min(arr_delay) < max(arr_delay)
            THEN var_pop(level_mean) / var_pop(arr_delay) END AS eta_squared
    FROM (
        SELECT *, avg(arr_delay) OVER (PARTITION BY level) AS level_mean
        FROM (SELECT arr_delay, {expr} AS level FROM flights)
        WHERE arr_delay IS NOT NULL AND level IS NOT NULL
    )""" for name, expr in _CATEGORY_EXPRESSIONS.items())

DELAY_BY_CALENDAR = """
    SELECT dimension, level, count(*) AS n, avg(arr_delay) AS mean_delay,
        stddev_samp(arr_delay) AS sd_delay
    FROM (
        SELECT arr_delay,
            unnest(['flight_year', 'flight_month', 'day_of_month', 'day_of_week', 'dep_hour'])
                AS dimension,
            unnest([
                flight_year, flight_month, day_of_month, day_of_week, floor(crs_dep_time / 100)::INT
            ]) AS level
        FROM flights WHERE arr_delay IS NOT NULL
    )
    GROUP BY dimension, level"""

SCATTER_CELLS = """
    SELECT (floor(arr_delay / 15) * 15)::BIGINT AS delay_from,
        (floor(distance / 100) * 100)::BIGINT AS distance_from, count(*) AS n
    FROM flights WHERE arr_delay IS NOT NULL AND distance IS NOT NULL
    GROUP BY 1, 2"""

_MISSING_NAMES = ", ".join(
    f"if({name} IS NULL, '{name}', NULL)" for name in ALLOWED_NUMERIC_FIELDS
)

MISSING_PATTERNS = f"""
    SELECT coalesce(array_to_string(names, ','), '') AS missing, len(names)::INT AS n_missing,
        count(*) AS n
    FROM (SELECT [name FOR name IN [{_MISSING_NAMES}] IF name IS NOT NULL] AS names FROM flights)
    GROUP BY names"""
