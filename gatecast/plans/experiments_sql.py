"""DuckDB SQL reference queries for the end-to-end jobs with linear models on numeric features."""

from gatecast.plans.inputs_sql import (
    IS_USABLE,
    PREDICTION_EXPR,
    RECORDS_CTE,
    PARAM_GRID_CTE,
    SPLIT_CTE,
    accuracy,
    hash_bucket_sql,
    finite_number_sql,
    grid_fits_sql,
    sweep_regression_sql,
)


def _build_tuned_accuracy_sql(
    source_table: str, key_col: str, free_constants: bool = False
) -> str:
    return f"""{PARAM_GRID_CTE},
    usable AS (
        SELECT *, {hash_bucket_sql(12345, key_col)} < 70 AS trains, {hash_bucket_sql(12346, key_col)} < 70 AS fits
        FROM {source_table} WHERE {IS_USABLE}
    ),
    fitted AS (
        SELECT 'inner' AS part, * FROM usable WHERE trains AND fits
        UNION ALL
        SELECT 'whole', * FROM usable WHERE trains
    ),
    models AS ({grid_fits_sql("fitted", free_constants)}),
    winner AS (
        SELECT candidate FROM models, usable WHERE part = 'inner' AND trains AND NOT fits
        GROUP BY candidate ORDER BY avg(({PREDICTION_EXPR} - arr_delay) ^ 2), candidate LIMIT 1
    )
    SELECT {accuracy("arr_delay", PREDICTION_EXPR)}
    FROM models JOIN winner USING (candidate), usable WHERE part = 'whole' AND NOT trains"""


TUNED_LINEAR_ACCURACY = f"WITH {_build_tuned_accuracy_sql('flights', 'flight_id')}"

TUNED_LINEAR_ACCURACY_FROM_CSV = f"""
    WITH {RECORDS_CTE},
    numbers AS (
        SELECT line, {finite_number_sql("f[15]")} AS arr_delay, {finite_number_sql("f[16]")} AS dep_delay,
            {finite_number_sql("f[21]")} AS taxi_out
        FROM records
    ),
    {_build_tuned_accuracy_sql("numbers", "line", free_constants=True)}"""

TIMETABLE_FORECASTS = f"""
    WITH {SPLIT_CTE},
    folded AS (
        SELECT *, if(trains, tuning_bucket % 5, NULL)::INT AS fold, arr_delay::DOUBLE AS label
        FROM labelled
    ),
    levels AS MATERIALIZED (
        SELECT flight_id, coalesce(fold, 5) AS own_fold, label, unnest(range(1, 8)) AS i,
            unnest([
                [unique_carrier], [origin], [dest], [origin, dest], [flight_month::VARCHAR],
                [day_of_week::VARCHAR], [floor(crs_dep_time / 100)::BIGINT::VARCHAR]
            ]) AS level
        FROM folded
    ),
    sources AS (
        SELECT left_out, i, level, count(*) AS n, sum(label) AS total,
            sum(n) OVER every AS all_n, sum(total) OVER every AS all_total
        FROM levels JOIN range(6) AS t(left_out) ON own_fold NOT IN (left_out, 5)
        GROUP BY left_out, i, level WINDOW every AS (PARTITION BY left_out, i)
    ),
    effects AS MATERIALIZED (
        SELECT flight_id, l.i, coalesce((total * all_n - n * all_total) / all_n / (n + 20), 0) AS x
        FROM levels l LEFT JOIN sources s
            ON left_out = own_fold AND s.i = l.i AND s.level IS NOT DISTINCT FROM l.level
        UNION ALL
        SELECT flight_id, 0, label FROM folded
    ),
    learned AS (SELECT effects.* FROM effects JOIN folded USING (flight_id) WHERE trains),
    {sweep_regression_sql("learned", 7, 0.1)},
    model AS (
        SELECT i, if(i = 0, 0, v) AS slope, if(i = 0, mean, -v * mean) AS shift
        FROM swept JOIN (SELECT i, avg(x) AS mean FROM learned GROUP BY i) USING (i) WHERE j = 0
    )
    SELECT flight_id, fold, label, max(x) FILTER (i = 4) AS route_effect,
        sum(slope * x + shift) AS prediction
    FROM folded JOIN effects USING (flight_id) LEFT JOIN model USING (i)
    GROUP BY flight_id, fold, label"""

# Omits the prediction column: fitting its hundreds of one-hot features is impractical in SQL.
IMPUTED_TEST_FEATURES = f"""
    WITH {SPLIT_CTE},
    medians AS (
        SELECT origin, grouping(origin) = 1 AS overall,
            quantile_disc(dep_delay, 0.5) AS dep_delay, quantile_disc(taxi_out, 0.5) AS taxi_out
        FROM labelled WHERE trains GROUP BY ROLLUP (origin)
    )
    SELECT flight_id, arr_delay::DOUBLE AS label,
        coalesce(f.dep_delay, own.dep_delay, every.dep_delay, 0)::DOUBLE AS dep_delay_filled,
        coalesce(f.taxi_out, own.taxi_out, every.taxi_out, 0)::DOUBLE AS taxi_out_filled,
        (f.dep_delay IS NULL)::INT + (f.taxi_out IS NULL)::INT AS n_filled
    FROM labelled f LEFT JOIN medians own USING (origin) LEFT JOIN medians every ON every.overall
    WHERE NOT trains"""
