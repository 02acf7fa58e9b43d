"""DuckDB SQL equivalents of the training data preparation plans."""

from gatecast.plans.inputs_sql import SPLIT_CTE

ALLOWED_COLUMNS = """
    SELECT * EXCLUDE (
        arr_time, actual_elapsed_time, air_time, taxi_in, diverted, carrier_delay, weather_delay,
        nas_delay, security_delay, late_aircraft_delay
    )
    FROM flights"""

LABELLED_FLIGHTS = f"{ALLOWED_COLUMNS} WHERE arr_delay IS NOT NULL"

MODEL_COLUMNS = """
    SELECT flight_id, arr_delay, origin, dest, cancelled, arr_delay::DOUBLE AS delay_output_var,
        dep_delay::DOUBLE AS dep_delay_double, taxi_out::DOUBLE AS taxi_out_double
    FROM flights"""

MODEL_TABLE = f"{MODEL_COLUMNS} WHERE arr_delay IS NOT NULL"

ROW_ATTRITION = """
    SELECT flight_year, count(*) AS n_flights,
        count(*) FILTER (reason = 1) AS no_label_cancelled,
        count(*) FILTER (reason = 2) AS no_label_diverted,
        count(*) FILTER (reason = 3) AS no_label_other,
        count(*) FILTER (reason = 4) AS no_feature,
        count(*) FILTER (reason = 5) AS no_airport,
        count(*) FILTER (reason = 6) AS complete
    FROM (
        SELECT flight_year,
            CASE WHEN arr_delay IS NULL AND cancelled = 1 THEN 1
                WHEN arr_delay IS NULL AND diverted = 1 THEN 2
                WHEN arr_delay IS NULL THEN 3
                WHEN dep_delay IS NULL OR taxi_out IS NULL THEN 4
                WHEN origin IS NULL OR dest IS NULL THEN 5
                ELSE 6 END AS reason
        FROM flights
    )
    GROUP BY flight_year"""

SPLIT_ASSIGNMENTS = f"""
    WITH {SPLIT_CTE}
    SELECT flight_id, CASE WHEN trains THEN 'train' ELSE 'test' END AS side,
        CASE WHEN trains AND tuning_bucket < 70 THEN 'fit' WHEN trains THEN 'validate' END
            AS tuning_side
    FROM labelled"""

_AIRPORT_INDEX_CTES = f"""{SPLIT_CTE},
    numbering AS (
        SELECT role, code,
            (row_number() OVER (PARTITION BY role ORDER BY count(*) DESC, code) - 1)::INT
                AS code_index,
            count(*) AS n_train
        FROM (
            SELECT 'origin' AS role, origin AS code FROM labelled WHERE trains
            UNION ALL
            SELECT 'dest', dest FROM labelled WHERE trains AND origin IS NOT NULL
        )
        WHERE code IS NOT NULL
        GROUP BY role, code
    ),
    origins AS (SELECT *, (count(*) OVER ())::INT AS size FROM numbering WHERE role = 'origin'),
    dests AS (SELECT *, (count(*) OVER ())::INT AS size FROM numbering WHERE role = 'dest'),
    numbered AS (
        SELECT labelled.*, o.code_index AS origin_slot, o.size AS origin_size,
            d.code_index AS dest_slot, d.size AS dest_size
        FROM labelled JOIN origins o ON origin = o.code JOIN dests d ON dest = d.code
    )"""

AIRPORT_INDEX = f"WITH {_AIRPORT_INDEX_CTES} SELECT * FROM numbering"

INDEXED_FLIGHTS = f"""
    WITH {_AIRPORT_INDEX_CTES}
    SELECT flight_id, origin, dest, origin_slot AS origin_index, dest_slot AS dest_index
    FROM numbered"""

ONE_HOT_SLOTS = f"""
    WITH {_AIRPORT_INDEX_CTES}
    SELECT flight_id, origin_slot, origin_size, dest_slot, dest_size FROM numbered"""

NUMERIC_VECTORS = f"""
    WITH {SPLIT_CTE}
    SELECT flight_id, arr_delay::DOUBLE AS label, [dep_delay, taxi_out]::DOUBLE[] AS features
    FROM usable"""

AIRPORT_VECTORS = f"""
    WITH {_AIRPORT_INDEX_CTES}
    SELECT * FROM (
        SELECT flight_id,
            unnest([
                origin_slot, origin_size + dest_slot, origin_size + dest_size,
                origin_size + dest_size + 1
            ]) AS slot,
            unnest([1, 1, dep_delay, taxi_out])::DOUBLE AS amount,
            origin_size + dest_size + 2 AS vector_size
        FROM numbered WHERE dep_delay IS NOT NULL AND taxi_out IS NOT NULL
    )
    WHERE amount <> 0"""

UNSEEN_CODE_ROW_COUNTS = f"""
    WITH {_AIRPORT_INDEX_CTES}
    SELECT CASE WHEN o.code IS NULL THEN 'origin' ELSE 'dest' END AS role,
        CASE WHEN o.code IS NULL THEN origin ELSE dest END AS code, count(*) AS lost
    FROM test LEFT JOIN origins o ON origin = o.code LEFT JOIN dests d ON dest = d.code
    WHERE o.code IS NULL OR d.code IS NULL
    GROUP BY 1, 2"""

RECENT_DELAYS = """
    WITH d AS (SELECT DISTINCT * FROM departures),
    timed AS (
        SELECT flight_id, origin, dest, takeoff_ts AS t, t - INTERVAL 3 HOUR AS since
        FROM d WHERE takeoff_ts IS NOT NULL
    ),
    at_origin AS (
        SELECT f.flight_id, count(o.dep_delay) AS n, avg(o.dep_delay) AS mean
        FROM timed f JOIN d o ON o.origin = f.origin AND o.flight_id <> f.flight_id
            AND o.sent_ts < t AND o.sent_ts >= since
        GROUP BY 1
    ),
    last_messages AS (
        SELECT f.flight_id, a.arr_delay
        FROM (
            SELECT a.*, o.dest, o.sent_ts AS departed FROM arrivals a JOIN d o USING (flight_id)
        ) a
        JOIN timed f ON a.dest = f.dest AND a.flight_id <> f.flight_id AND departed < t
            AND a.sent_ts < t AND a.sent_ts >= since
        QUALIFY row_number() OVER (
            PARTITION BY f.flight_id, a.flight_id ORDER BY a.sent_ts DESC, message_id DESC
        ) = 1
    ),
    at_dest AS (
        SELECT flight_id, count(arr_delay) AS n, avg(arr_delay) AS mean
        FROM last_messages GROUP BY 1
    )
    SELECT flight_id, coalesce(o.n, 0) AS origin_n, o.mean AS origin_dep_delay,
        coalesce(a.n, 0) AS dest_n, a.mean AS dest_arr_delay
    FROM timed LEFT JOIN at_origin o USING (flight_id) LEFT JOIN at_dest a USING (flight_id)"""
