"""The reports on linear models with numeric features, in DuckDB SQL."""

from gatecast.dictionary import CANDIDATE_FEATURES, LABEL_COLUMN
from gatecast.plans.inputs_sql import (
    IS_USABLE,
    LATEST_REVISIONS_CTE,
    PREDICTION_EXPR,
    PARAM_GRID_CTE,
    SPLIT_CTE,
    grid_fits_sql,
    ridge_fit_sql,
    sweep_regression_sql,
)

_RMSE = f"sqrt(avg(({PREDICTION_EXPR} - arr_delay) ^ 2))"
_PARAM_COLUMNS = "candidate, strength, fit_intercept, penalty"

RIDGE_COEFFICIENTS = f"""
    WITH {SPLIT_CTE}
    SELECT unnest(['intercept', 'dep_delay', 'taxi_out']) AS term,
        unnest([intercept, b1, b2]) AS coefficient
    FROM ({ridge_fit_sql("train")})"""

GRID_ERRORS = f"""
    WITH {SPLIT_CTE}, {PARAM_GRID_CTE},
    fitted AS (SELECT 0 AS part, * FROM train WHERE tuning_bucket < 70)
    SELECT {_PARAM_COLUMNS}, count(arr_delay) AS n, {_RMSE} AS rmse,
        rmse IS NOT NULL AND row_number() OVER (ORDER BY rmse, candidate) = 1 AS is_best
    FROM settings LEFT JOIN ({grid_fits_sql("fitted")}) USING ({_PARAM_COLUMNS})
        LEFT JOIN train ON tuning_bucket >= 70
    GROUP BY {_PARAM_COLUMNS}"""

CROSS_VALIDATED_ERRORS = f"""
    WITH {SPLIT_CTE}, {PARAM_GRID_CTE},
    fitted AS (SELECT * FROM train, range(5) AS t(part) WHERE tuning_bucket % 5 <> part),
    folds AS (
        SELECT {_PARAM_COLUMNS}, {_RMSE} AS rmse
        FROM ({grid_fits_sql("fitted")}) JOIN train ON tuning_bucket % 5 = part
        GROUP BY {_PARAM_COLUMNS}, part
    )
    SELECT {_PARAM_COLUMNS},
        CASE WHEN count(rmse) = 5 THEN avg(rmse) END AS mean_rmse,
        CASE WHEN count(rmse) = 5 THEN stddev_samp(rmse) END AS sd_rmse,
        mean_rmse IS NOT NULL AND row_number() OVER (ORDER BY mean_rmse, candidate) = 1 AS is_best
    FROM settings LEFT JOIN folds USING ({_PARAM_COLUMNS}) GROUP BY {_PARAM_COLUMNS}"""

MODELS_PER_ORIGIN = f"""
    WITH {SPLIT_CTE},
    own AS ({ridge_fit_sql("train", "origin")}),
    own_errors AS (
        SELECT origin, count(*) AS n, {_RMSE} AS rmse FROM test JOIN own USING (origin) GROUP BY 1
    ),
    overall_errors AS (
        SELECT origin, {_RMSE} AS overall_rmse FROM test, ({ridge_fit_sql("train")}) GROUP BY 1
    )
    SELECT origin, n_fit AS n_train, intercept, b1 AS dep_delay_slope, b2 AS taxi_out_slope,
        coalesce(n, 0) AS n, rmse, overall_rmse
    FROM own LEFT JOIN own_errors USING (origin) LEFT JOIN overall_errors USING (origin)
    WHERE origin IS NOT NULL"""

YEARLY_BACKTEST = f"""
    WITH usable AS (SELECT * FROM flights WHERE {IS_USABLE}),
    earlier AS (
        SELECT later, usable.*
        FROM usable JOIN (SELECT DISTINCT flight_year AS later FROM usable) ON flight_year < later
    )
    SELECT flight_year, n_fit AS n_train, count(*) AS n, {_RMSE} AS rmse,
        avg(abs({PREDICTION_EXPR} - arr_delay)) AS mae, avg({PREDICTION_EXPR} - arr_delay) AS bias
    FROM usable JOIN ({ridge_fit_sql("earlier", "later")}) ON flight_year = later
    GROUP BY flight_year, n_fit"""

FITS_BEFORE_AFTER_REVISIONS = f"WITH {LATEST_REVISIONS_CTE}" + " UNION ALL ".join(
    f"""
    SELECT '{stage}' AS stage, n_fit AS n, intercept, b1 AS dep_delay_slope, b2 AS taxi_out_slope
    FROM ({ridge_fit_sql(f"(SELECT * FROM {table} WHERE {IS_USABLE})")})"""
    for stage, table in (("before", "flights"), ("after", "revised"))
)

_NUMERIC_COLUMNS = (LABEL_COLUMN, *CANDIDATE_FEATURES)

COEFFICIENT_ERRORS = f"""
    WITH {SPLIT_CTE},
    complete AS (FROM train WHERE {" AND ".join(f"{name} IS NOT NULL" for name in _NUMERIC_COLUMNS)}),
    numbers AS (
        SELECT flight_id, unnest(range({len(_NUMERIC_COLUMNS)})) AS i,
            unnest([{", ".join(_NUMERIC_COLUMNS)}])::DOUBLE AS x
        FROM complete
    ),{sweep_regression_sql("numbers", len(CANDIDATE_FEATURES))},
    size AS (SELECT count(*) AS n FROM complete),
    fitted AS (
        SELECT i AS j, avg(x) AS mean FROM numbers GROUP BY i HAVING i > 0 AND min(x) < max(x)
    ),
    residuals AS (
        SELECT flight_id, sum(if(i = 0, gap, -gap * v)) AS e
        FROM centred JOIN swept USING (i) WHERE j = 0 GROUP BY flight_id
    ),
    slope_weights AS (
        SELECT flight_id, j, any_value(mean) AS mean, sum(gap * v) AS weight
        FROM centred JOIN swept USING (i) JOIN fitted USING (j) WHERE i > 0 GROUP BY flight_id, j
    ),
    weights AS (
        SELECT flight_id, j, weight FROM slope_weights
        UNION ALL
        SELECT flight_id, 0, 1 / any_value(n) - coalesce(sum(mean * weight), 0)
        FROM size, complete LEFT JOIN slope_weights USING (flight_id) GROUP BY flight_id
    ),
    days AS (
        SELECT j, fsum(weight * arr_delay) AS share, sum(weight * e) AS pull, sum(weight ^ 2) AS w2
        FROM weights JOIN residuals USING (flight_id) JOIN complete USING (flight_id)
        GROUP BY j, flight_year, flight_month, day_of_month
    ),
    noise AS (
        SELECT v / freedom AS variance
        FROM swept, (SELECT n - 1 - (SELECT count(*) FROM fitted) AS freedom FROM size)
        WHERE i = 0 AND j = 0 AND v IS NOT NULL AND freedom > 0
    ),
    terms AS (
        SELECT j, sum(share) AS coefficient, sqrt(variance * sum(w2)) AS std_error,
            sqrt(sum(pull ^ 2)) AS day_std_error, if(j > 0, sum(w2) * v, NULL) AS vif
        FROM noise, days JOIN products USING (j) WHERE i = j GROUP BY j, variance, v
    )
    SELECT {["intercept", *CANDIDATE_FEATURES]}[j + 1] AS term, n AS n_train, coefficient, std_error,
        coefficient / nullif(std_error, 0) AS t_value, day_std_error, vif
    FROM size, range({len(_NUMERIC_COLUMNS)}) AS t(j) LEFT JOIN terms USING (j)"""
