"""DuckDB SQL equivalents of the streaming jobs' output after all input has been processed."""

from stewardry.plans.equivalent_sql import TRIP_CONTENT, TRIPS, UPDATES, ZONES
from stewardry.plans.glucose.equivalent_sql import READINGS

_IS_LATE_SQL = "loaded_at > tpep_pickup_datetime + INTERVAL 24 HOUR"

INGESTED_PER_DAY = f"""
    SELECT loaded_at::DATE AS load_date, count(*) AS row_count, count(DISTINCT row_no) AS distinct_rows,
        coalesce(sum(fare_amount), 0) AS fare_total, count(*) FILTER ({_IS_LATE_SQL}) AS late_rows
    FROM trips GROUP BY 1
"""

DISTINCT_VALID_TRIPS = f"WITH {TRIPS} SELECT {TRIP_CONTENT} FROM cleaned"

HOURLY_METRICS = f"""
    WITH {ZONES}
    SELECT date_trunc('hour', tpep_pickup_datetime) AS hour_start, borough, count(*) FILTER (NOT {_IS_LATE_SQL}) AS trip_count,
        coalesce(sum(fare_amount) FILTER (NOT {_IS_LATE_SQL}), 0) AS fare_total, count(*) FILTER ({_IS_LATE_SQL}) AS late_count
    FROM trips LEFT JOIN zones ON locationid = pulocationid WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL
"""

ORPHAN_USAGE = """
    SELECT locationid, count(*) AS trip_count, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
    FROM (SELECT loaded_at, unnest(list_distinct([pulocationid, dolocationid])) AS locationid FROM trips)
    ANTI JOIN zone_lookup USING (locationid) GROUP BY 1
"""

MATCHED_CORRECTIONS = """
    SELECT DISTINCT correction_id, row_no, op, t.fare_amount AS fare_before, c.fare_amount AS fare_after
    FROM trip_corrections c JOIN trips t USING (row_no) WHERE issued_at BETWEEN loaded_at AND loaded_at + INTERVAL 7 DAY
"""

_NEWEST_FIRST = "ORDER BY updated_at DESC NULLS LAST, update_id DESC"

LATEST_ZONE_FIELDS = f"""
    WITH {UPDATES}
    SELECT locationid, any_value(borough {_NEWEST_FIRST}) FILTER (op = 'upsert') AS borough,
        any_value(zone_name {_NEWEST_FIRST}) FILTER (op = 'upsert') AS zone_name,
        any_value(service_zone {_NEWEST_FIRST}) FILTER (op = 'upsert') AS service_zone,
        first(update_id {_NEWEST_FIRST}) AS last_update_id, first(op {_NEWEST_FIRST}) = 'upsert' AS active
    FROM updates GROUP BY 1
"""

GLUCOSE_ALERTS = f"""
    WITH {READINGS}
    SELECT patientid, time_bucket(INTERVAL 10 MINUTE, timeof) - to_minutes(10 * back) AS period_start,
        if(avg(value) < 70, 'low', 'high') AS kind, count(*) AS readings, avg(value) AS mean_glucose
    FROM (SELECT *, unnest([0, 1, 2]) AS back FROM readings)
    GROUP BY 1, 2 HAVING count(*) >= 3 AND mean_glucose NOT BETWEEN 70 AND 180
"""

SENSOR_SESSIONS = """
    WITH instants AS (
        SELECT patientid, timeof, max(glucosevaluemgdl) AS value,
            coalesce(timeof > lag(timeof) OVER by_time + INTERVAL 15 MINUTE, true) AS starts
        FROM glucose_readings WHERE patientid IS NOT NULL AND timeof IS NOT NULL GROUP BY 1, 2
        WINDOW by_time AS (PARTITION BY patientid ORDER BY timeof)
    )
    SELECT patientid, min(timeof) AS started_at, max(timeof) AS ended_at, count(*) AS instants,
        max(value) AS max_glucose
    FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY patientid ORDER BY timeof) AS run FROM instants)
    GROUP BY patientid, run
"""
