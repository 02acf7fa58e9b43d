"""DuckDB SQL for the expected streaming output tables once all messages have arrived."""

from gatecast.plans.inputs_sql import (
    IS_USABLE,
    PREDICTION_EXPR,
    RECORDS_CTE,
    finite_number_sql,
    ridge_fit_sql,
)

_FEED_CTES = f"""
    departed AS (SELECT DISTINCT * FROM departures),
    last_messages AS (
        SELECT * FROM arrivals
        QUALIFY row_number() OVER (
            PARTITION BY flight_id ORDER BY sent_ts DESC, message_id DESC
        ) = 1
    ),
    history AS (SELECT * FROM flights WHERE {IS_USABLE}),
    forecasts AS (
        SELECT flight_id, takeoff_ts, origin, {PREDICTION_EXPR} AS prediction
        FROM departed, ({ridge_fit_sql("history")}) WHERE prediction IS NOT NULL
    )"""

MODEL_TABLE_FROM_CSV = f"""
    WITH {RECORDS_CTE}
    SELECT line_id, file_name, nullif(f[17], '') AS origin, nullif(f[18], '') AS dest,
        {finite_number_sql("f[15]")} AS delay_output_var, {finite_number_sql("f[16]")} AS dep_delay_double,
        {finite_number_sql("f[21]")} AS taxi_out_double
    FROM records WHERE delay_output_var IS NOT NULL"""

LIVE_FORECASTS = f"WITH {_FEED_CTES} SELECT * FROM forecasts"

LABELLED_DEPARTURES = f"""
    WITH {_FEED_CTES}
    SELECT flight_id, takeoff_ts, origin, dest, dep_delay, taxi_out, arr_delay, message_id
    FROM departed JOIN last_messages USING (flight_id) WHERE arr_delay IS NOT NULL"""

DAILY_ACCURACY = f"""
    WITH {_FEED_CTES}
    SELECT make_timestamp(epoch_us(takeoff_ts))::DATE AS takeoff_date, count(*) AS n,
        sqrt(avg((prediction - arr_delay) ^ 2)) AS rmse, avg(abs(prediction - arr_delay)) AS mae,
        avg(prediction - arr_delay) AS bias
    FROM forecasts JOIN last_messages USING (flight_id)
    WHERE arr_delay IS NOT NULL AND takeoff_ts IS NOT NULL
    GROUP BY 1"""

OVERDUE_FLIGHTS = f"""
    WITH {_FEED_CTES}
    SELECT flight_id, takeoff_ts, min(arrivals.sent_ts) AS first_sent_ts,
        CASE WHEN first_sent_ts IS NULL THEN 'missing' ELSE 'late' END AS status
    FROM departed LEFT JOIN arrivals USING (flight_id) WHERE takeoff_ts IS NOT NULL
    GROUP BY flight_id, takeoff_ts
    HAVING first_sent_ts IS NULL OR first_sent_ts > takeoff_ts + INTERVAL 24 HOURS"""

FEATURE_WINDOWS = f"""
    WITH {_FEED_CTES}
    SELECT origin, to_timestamp((floor(epoch(takeoff_ts) / 3600) - back) * 3600) AS window_start,
        count(*) AS n, count(*) FILTER (dep_delay IS NULL OR taxi_out IS NULL) AS incomplete,
        avg(dep_delay) AS mean_dep_delay, avg(taxi_out) AS mean_taxi_out
    FROM departed, range(3) AS t(back) WHERE takeoff_ts IS NOT NULL
    GROUP BY 1, 2"""

UNKNOWN_AIRPORTS = f"WITH {_FEED_CTES}" + " UNION ALL ".join(f"""
    SELECT '{airport_col}' AS role, {airport_col} AS code, count(*) AS n, min(takeoff_ts) AS first_takeoff,
        max(takeoff_ts) AS last_takeoff
    FROM departed
    WHERE {airport_col} IS NOT NULL AND NOT EXISTS (
        SELECT * FROM flights f
        WHERE f.{airport_col} = departed.{airport_col} AND f.arr_delay IS NOT NULL AND f.origin IS NOT NULL
    )
    GROUP BY {airport_col}""" for airport_col in ("origin", "dest"))

MODELS_PER_CARRIER = f"""
    WITH {_FEED_CTES}
    SELECT m.unique_carrier, n_fit AS n, intercept, b1 AS dep_delay_slope, b2 AS taxi_out_slope,
        sqrt(avg(({PREDICTION_EXPR} - arr_delay) ^ 2)) AS rmse
    FROM history JOIN ({ridge_fit_sql("history", "unique_carrier")}) m
        ON history.unique_carrier IS NOT DISTINCT FROM m.unique_carrier
    GROUP BY ALL"""
