"""DuckDB SQL shared by the reports. Each ``*_CTE`` constant holds common table expressions."""

from gatecast.dictionary import CSV_HEADER


def hash_bucket_sql(seed: int, key: str = "flight_id") -> str:
    return f"('0x' || substr(md5('{seed}:' || {key}), 1, 8))::BIGINT % 100"


def number(expr: str) -> str:
    decimal_pattern = "([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    is_numeric = (
        f"regexp_full_match({expr}, ' *([+-]?({decimal_pattern}|Infinity)|NaN) *')"
    )
    return f"CASE WHEN {is_numeric} THEN TRY_CAST(trim({expr}) AS DOUBLE) END"


def finite_number_sql(expr: str) -> str:
    return f"CASE WHEN isfinite({number(expr)}) THEN {number(expr)} END"


def accuracy(label: str = "label", prediction: str = "prediction") -> str:
    """Build aggregate expressions for the row count, RMSE, MAE, R2 and explained variance."""
    mse = f"avg(({prediction} - {label}) ^ 2)"
    return f"""
        count({prediction} - {label}) AS n,
        sqrt({mse}) AS rmse,
        avg(abs({prediction} - {label})) AS mae,
        CASE WHEN min({label}) < max({label}) THEN 1 - {mse} / var_pop({label}) END AS r2,
        var_pop({prediction}) + (avg({prediction}) - avg({label})) ^ 2 AS explained_variance"""


def ridge_fit_sql(source: str, group_by: str = "") -> str:
    """Build a per-group ridge fit query returning ``n_fit``, ``intercept``, ``b1`` and ``b2``."""
    group_keys = f"{group_by}, " if group_by else ""
    return f"""
        SELECT {group_keys} n_fit, my - b1 * m1 - b2 * m2 AS intercept, b1, b2
        FROM (
            SELECT *,
                CASE WHEN v1 > 0 THEN v1 * (1 + shrink) ELSE 1 END AS a1,
                CASE WHEN v2 > 0 THEN v2 * (1 + shrink) ELSE 1 END AS a2,
                (c1 * a2 - c2 * c12) / (a1 * a2 - c12 * c12) AS b1,
                (c2 * a1 - c1 * c12) / (a1 * a2 - c12 * c12) AS b2
            FROM (
                SELECT {group_keys} count(*) AS n_fit,
                    avg(arr_delay) AS my, avg(dep_delay) AS m1, avg(taxi_out) AS m2,
                    var_pop(dep_delay) AS v1, var_pop(taxi_out) AS v2,
                    covar_pop(dep_delay, taxi_out) AS c12,
                    covar_pop(dep_delay, arr_delay) AS c1, covar_pop(taxi_out, arr_delay) AS c2,
                    coalesce(0.1 / nullif(stddev_pop(arr_delay), 0), 1) AS shrink
                FROM {source} {f"GROUP BY {group_by}" if group_by else ""}
            )
        )"""


def grid_fits_sql(source: str, constant_as_intercept: bool = False) -> str:
    """Build a query that fits each ``part`` of the source with each of the eight grid candidates.

    Lasso is solved by enumerating the nine sign patterns of the two slopes and taking the minimum.
    With ``constant_as_intercept``, a constant feature acts as the intercept if none is fitted.
    """
    return f"""
        SELECT part, candidate, strength, fit_intercept, penalty,
            k * (my - u1 / s1 * m1 - u2 / s2 * m2) AS level,
            if(stand_in = 1, level / m1, u1 / s1) AS b1,
            if(stand_in = 2, level / m2, u2 / s2) AS b2,
            if(stand_in = 0, level, 0) AS intercept
        FROM (
            SELECT *,
                CASE WHEN fit_intercept OR NOT {constant_as_intercept} THEN 0
                    WHEN sd1 = 0 AND m1 <> 0 THEN 1 WHEN sd2 = 0 AND m2 <> 0 THEN 2 ELSE 0
                END AS stand_in,
                (fit_intercept OR stand_in > 0)::INT AS k,
                CASE WHEN penalty = 'ridge' AND sy > 0 THEN strength / sy ELSE 0 END AS l2,
                if(sd1 > 0, sd1, 1) AS s1,
                if(sd2 > 0, sd2, 1) AS s2,
                CASE penalty WHEN 'lasso' THEN strength ELSE 0 END AS l1,
                if(sd1 > 0, (q11 - k * m1 * m1) / (s1 * s1) + l2, 1) AS g1,
                if(sd2 > 0, (q22 - k * m2 * m2) / (s2 * s2) + l2, 1) AS g2,
                (q12 - k * m1 * m2) / (s1 * s2) AS g12,
                (q1y - k * m1 * my) / s1 AS t1,
                (q2y - k * m2 * my) / s2 AS t2,
                g12 * abs(sign1 * sign2) AS h,
                abs(sign1) * ((t1 - l1 * sign1) * g2 - (t2 - l1 * sign2) * h) / (g1 * g2 - h * h)
                    AS u1,
                abs(sign2) * ((t2 - l1 * sign2) * g1 - (t1 - l1 * sign1) * h) / (g1 * g2 - h * h)
                    AS u2
            FROM (
                SELECT part, avg(y) AS my, avg(x1) AS m1, avg(x2) AS m2,
                    stddev_pop(y) AS sy, stddev_pop(x1) AS sd1, stddev_pop(x2) AS sd2,
                    avg(x1 * x1) AS q11, avg(x2 * x2) AS q22, avg(x1 * x2) AS q12,
                    avg(x1 * y) AS q1y, avg(x2 * y) AS q2y
                FROM (
                    SELECT part, arr_delay::DOUBLE AS y, dep_delay::DOUBLE AS x1,
                        taxi_out::DOUBLE AS x2
                    FROM {source}
                )
                GROUP BY part
            ), settings, range(-1, 2) AS a(sign1), range(-1, 2) AS b(sign2)
            WHERE (sign1 = 0 OR sd1 > 0) AND (sign2 = 0 OR sd2 > 0)
                AND (sy > 0 OR penalty = 'lasso' OR (sign1 = 0 AND sign2 = 0))
                AND g1 * g2 > h * h
        )
        QUALIFY row_number() OVER (
            PARTITION BY part, candidate
            ORDER BY g1 * u1 * u1 + 2 * g12 * u1 * u2 + g2 * u2 * u2 - 2 * (t1 * u1 + t2 * u2)
                + 2 * l1 * (abs(u1) + abs(u2))
        ) = 1"""


def sweep_regression_sql(source: str, num_features: int, reg_param: float = 0) -> str:
    """Build CTEs regressing column 0 of ``source(flight_id, i, x)`` on columns 1..``num_features``.

    ``centred`` holds the mean-centred values and ``products(i, j, v)`` their cross-product sums.
    After Gauss-Jordan elimination, ``swept`` holds the slopes at ``j = 0``, the inverse matrix at
    ``i, j > 0`` and the residual sum of squares at ``(0, 0)``. All of its values are null if the
    features are linearly dependent.
    """
    sweep_ctes = (f"""
    step{k} AS MATERIALIZED (
        SELECT a.i, a.j,
            CASE WHEN a.i = {k} AND a.j = {k} THEN 1 / pivot_value
                WHEN a.i = {k} THEN a.v / pivot_value WHEN a.j = {k} THEN -a.v / pivot_value
                ELSE a.v - c.v * r.v / pivot_value END AS v
        FROM step{k - 1} a
            JOIN step{k - 1} c ON c.i = a.i AND c.j = {k}
            JOIN step{k - 1} r ON r.j = a.j AND r.i = {k},
            (SELECT if(now.v > 1e-12 * step0.v, now.v, NULL) AS pivot_value
             FROM step{k - 1} now JOIN step0 USING (i, j) WHERE i = {k} AND j = {k})
    )""" for k in range(1, num_features + 1))
    return f"""
    centred AS MATERIALIZED (
        SELECT *, if(min(x) OVER own < max(x) OVER own, x - avg(x) OVER own, 0) AS gap
        FROM {source} WINDOW own AS (PARTITION BY i)
    ),
    products AS MATERIALIZED (
        SELECT a.i, b.i AS j, fsum(a.gap * b.gap) AS v
        FROM centred a JOIN centred b USING (flight_id) GROUP BY ALL
    ),
    step0 AS MATERIALIZED (
        SELECT i, j,
            CASE WHEN i <> j OR i = 0 THEN v WHEN v > 0 THEN v * (1 + shrink) ELSE 1 END AS v
        FROM products,
            (SELECT coalesce({reg_param} / nullif(stddev_pop(gap), 0), {reg_param}) AS shrink
             FROM centred WHERE i = 0)
    ),{",".join(sweep_ctes)},
    swept AS (FROM step{num_features})"""


PREDICTION_EXPR = "(intercept + b1 * dep_delay + b2 * taxi_out)"
IS_USABLE = "arr_delay IS NOT NULL AND dep_delay IS NOT NULL AND taxi_out IS NOT NULL"

PARAM_GRID_CTE = """
    settings AS (
        SELECT (i + 1)::INT AS candidate,
            (CASE WHEN i < 4 THEN 0.1 ELSE 0.01 END)::DOUBLE AS strength,
            i % 4 < 2 AS fit_intercept,
            CASE WHEN i % 2 = 0 THEN 'ridge' ELSE 'lasso' END AS penalty
        FROM range(8) AS t(i)
    )"""

RECORDS_CTE = f"""
    records AS (
        SELECT *, string_split(line, ',') AS f
        FROM flight_lines WHERE line <> '{CSV_HEADER}' AND trim(line, ' ') <> ''
    )"""

SPLIT_CTE = f"""
    labelled AS (
        SELECT *, {hash_bucket_sql(12345)} < 70 AS trains, {hash_bucket_sql(12346)} AS tuning_bucket
        FROM flights WHERE arr_delay IS NOT NULL
    ),
    usable AS (SELECT * FROM labelled WHERE {IS_USABLE}),
    train AS (SELECT * FROM usable WHERE trains),
    test AS (SELECT * FROM usable WHERE NOT trains)"""

HOLDOUT_CTE = f"""{SPLIT_CTE},
    model AS ({ridge_fit_sql("train")}),
    scored AS (
        SELECT usable.*, arr_delay::DOUBLE AS label, {PREDICTION_EXPR} AS prediction
        FROM usable, model WHERE n_fit > 0
    ),
    holdout AS (SELECT * FROM scored WHERE NOT trains)"""

LATEST_REVISIONS_CTE = """
    latest AS (
        SELECT * FROM flight_revisions
        QUALIFY row_number() OVER (
            PARTITION BY flight_id ORDER BY revised_ts DESC, revision_id DESC
        ) = 1
    ),
    revised AS (
        SELECT flight_id, NULL::BIGINT AS revision_id, * EXCLUDE (flight_id)
        FROM flights WHERE flight_id NOT IN (SELECT flight_id FROM latest)
        UNION ALL BY NAME
        SELECT * EXCLUDE (revised_ts, withdrawn) FROM latest WHERE NOT withdrawn
    )"""
