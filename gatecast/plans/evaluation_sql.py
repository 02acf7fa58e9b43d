"""DuckDB SQL reference queries for the evaluation reports."""

from gatecast.plans.inputs_sql import HOLDOUT_CTE, accuracy

_RMSE = "sqrt(avg((prediction - label) ^ 2)) AS rmse"
_MAE = "avg(abs(prediction - label)) AS mae"

HOLDOUT_PREDICTIONS = (
    f"WITH {HOLDOUT_CTE} SELECT flight_id, label, prediction FROM holdout"
)

CARRY_OVER_ACCURACY = f"""
    WITH pairs AS (
        SELECT flight_year, arr_delay::DOUBLE AS label, dep_delay::DOUBLE AS prediction
        FROM flights WHERE arr_delay IS NOT NULL AND dep_delay IS NOT NULL
    )
    SELECT coalesce(flight_year::VARCHAR, 'unknown') AS period, {accuracy()} FROM pairs GROUP BY 1
    UNION ALL
    SELECT 'all', {accuracy()} FROM pairs"""

_BASELINE_EXPRESSIONS = {
    "train_mean": "(SELECT avg(arr_delay) FROM train)",
    "carry_over": "dep_delay",
    "route_carry_over": (
        "dep_delay + coalesce(lost, (SELECT avg(arr_delay - dep_delay) FROM train))"
    ),
    "linear": "(SELECT intercept + b1 * dep_delay + b2 * taxi_out FROM model)",
}

BASELINE_ERRORS = f"""
    WITH {HOLDOUT_CTE},
    routes AS (SELECT origin, dest, avg(arr_delay - dep_delay) AS lost FROM train GROUP BY 1, 2)
    """ + " UNION ALL ".join(
    f"""
    SELECT '{method}' AS method, count(*) AS n, {_RMSE}, {_MAE}
    FROM (
        SELECT arr_delay::DOUBLE AS label, {prediction} AS prediction
        FROM test LEFT JOIN routes USING (origin, dest)
    )""" for method, prediction in _BASELINE_EXPRESSIONS.items()
)

SEGMENT_ERRORS = f"""
    WITH {HOLDOUT_CTE}
    SELECT dimension, segment, count(*) AS n, {_RMSE}, {_MAE}, avg(prediction - label) AS bias
    FROM (
        SELECT label, prediction,
            unnest(['carrier', 'origin', 'area', 'year', 'all']) AS dimension,
            unnest([unique_carrier, origin, area, flight_year::VARCHAR, 'all']) AS segment
        FROM holdout LEFT JOIN airports ON origin = airport_code
    )
    GROUP BY dimension, segment"""

CALIBRATION = f"""
    WITH {HOLDOUT_CTE}
    SELECT (floor(prediction / 15) * 15)::BIGINT AS band_start, count(*) AS n,
        avg(prediction) AS mean_prediction, avg(label) AS mean_label, {_RMSE}
    FROM holdout GROUP BY 1"""

WARNING_CURVE = f"""
    WITH {HOLDOUT_CTE},
    thresholds AS (SELECT DISTINCT floor(prediction)::BIGINT AS threshold FROM holdout)
    SELECT threshold, count(*) FILTER (prediction >= threshold) AS warned,
        count(*) FILTER (prediction >= threshold AND label >= 15) AS caught,
        caught / warned AS precision,
        caught / nullif(count(*) FILTER (label >= 15), 0) AS recall,
        (warned - caught) / nullif(count(*) FILTER (label < 15), 0) AS false_alarm_rate
    FROM thresholds, holdout GROUP BY threshold"""

WORST_FORECASTS = f"""
    WITH {HOLDOUT_CTE}
    SELECT flight_id, origin,
        (row_number() OVER (
            PARTITION BY origin ORDER BY abs(prediction - label) DESC, flight_id
        ))::INT AS error_rank,
        label, prediction
    FROM holdout QUALIFY error_rank <= 10"""

INTERVAL_COVERAGE = f"""
    WITH {HOLDOUT_CTE},
    ranges AS (
        SELECT unique_carrier, count(*) AS n_train,
            list_sort(list(label - prediction)) AS residuals,
            residuals[(5 * n_train + 99) // 100] AS low,
            residuals[(95 * n_train + 99) // 100] AS high
        FROM scored WHERE trains AND unique_carrier IS NOT NULL GROUP BY unique_carrier
    )
    SELECT unique_carrier, n_train, low, high, count(label) AS n,
        count(*) FILTER (label - prediction BETWEEN low AND high) AS covered,
        covered / nullif(n, 0) AS coverage
    FROM ranges LEFT JOIN holdout USING (unique_carrier)
    GROUP BY unique_carrier, n_train, low, high"""

FEATURE_DRIFT = " UNION ALL ".join(f"""
    SELECT '{feature}' AS feature,
        count(*) FILTER (NOT live) AS n_history, count(*) FILTER (live) AS n_live,
        avg(v) FILTER (NOT live) AS mean_history, avg(v) FILTER (live) AS mean_live,
        max(abs(history_share - live_share)) AS ks
    FROM (
        SELECT *,
            sum(live::INT) OVER (ORDER BY v) / nullif(sum(live::INT) OVER (), 0) AS live_share,
            sum(1 - live::INT) OVER (ORDER BY v) / nullif(sum(1 - live::INT) OVER (), 0)
                AS history_share
        FROM (
            SELECT {feature} AS v, false AS live FROM flights WHERE arr_delay IS NOT NULL
            UNION ALL
            SELECT any_value({feature}), true FROM departures GROUP BY flight_id
        )
        WHERE v IS NOT NULL
    )""" for feature in ("dep_delay", "taxi_out", "distance", "crs_elapsed_time"))
