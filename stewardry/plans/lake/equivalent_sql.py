"""DuckDB SQL equivalents of the lake jobs."""

from stewardry.plans.equivalent_sql import CORRECTIONS, TRIPS, ZONES, normalized
from stewardry.plans.trips.quality import VALIDATED_COLUMNS

_MERGED = f"""
    winners AS (
        SELECT row_no, op, correction_id, vendorid, pickup_at AS tpep_pickup_datetime,
            dropoff_at AS tpep_dropoff_datetime,
            pulocationid, dolocationid, fare_amount
        FROM judged WHERE verdict = 'ok'
        QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY issued_at DESC NULLS LAST, correction_id DESC) = 1
    ),
    merged AS (
        SELECT t.* REPLACE (
            coalesce(t.row_no, w.row_no) AS row_no,
            {", ".join(f"if(op IS NULL, t.{name}, w.{name}) AS {name}" for name in VALIDATED_COLUMNS)}
        ), correction_id
        FROM trips t FULL JOIN winners w ON t.row_no = w.row_no WHERE op IS DISTINCT FROM 'delete'
    )
"""

CLEANED_TRIPS = f"WITH {TRIPS} SELECT * FROM cleaned"

STANDARDIZED_ZONES = f"""
    WITH {ZONES},
    plain AS (
        SELECT match_key, locationid, nullif(plain_borough, '') AS borough,
            nullif({normalized("zone_name")}, '') AS zone_name,
            nullif({normalized("service_zone")}, '') AS service_zone
        FROM keyed
    )
    SELECT match_key, min(locationid) AS locationid, borough, zone_name,
        first(service_zone ORDER BY votes DESC, locationid) AS service_zone, count(*) AS source_count
    FROM (SELECT *, count(service_zone) OVER (PARTITION BY match_key, service_zone) AS votes FROM plain)
    GROUP BY match_key, borough, zone_name
"""

DAILY_METRICS = f"""
    WITH {TRIPS}
    SELECT tpep_pickup_datetime::DATE AS pickup_date, count(*) AS trip_count, sum(fare_amount) AS fare_total,
        avg(fare_amount) AS fare_avg, coalesce(sum(tip_amount), 0) AS tip_total,
        avg(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60e6 AS minutes_avg
    FROM cleaned GROUP BY 1
"""

ZONE_ANALYTICS = f"""
    WITH {ZONES}, {TRIPS},
    starts AS (
        SELECT golden_id, count(*) AS trips, sum(fare_amount) AS total, avg(fare_amount) AS mean
        FROM cleaned JOIN crosswalk ON locationid = pulocationid GROUP BY 1
    ),
    ends AS (SELECT golden_id, count(*) AS trips FROM cleaned JOIN crosswalk ON locationid = dolocationid GROUP BY 1)
    SELECT locationid, match_key, coalesce(starts.trips, 0) AS pickups, coalesce(ends.trips, 0) AS dropoffs,
        coalesce(total, 0) AS fare_total, mean AS fare_avg
    FROM crosswalk LEFT JOIN starts USING (golden_id) LEFT JOIN ends USING (golden_id) WHERE locationid = golden_id
"""

LAKE_ROW_COUNTS = f"""
    WITH {ZONES}, {TRIPS}
    SELECT 'bronze/yellow_tripdata' AS table_path, count(*) AS row_count FROM trips
    UNION ALL SELECT 'bronze/taxi_zones', count(*) FROM zones
    UNION ALL SELECT 'silver/trips_cleaned', count(*) FROM cleaned
    UNION ALL SELECT 'silver/zones_standardized', count(DISTINCT match_key) FROM keyed
    UNION ALL SELECT 'gold/zone_analytics', count(DISTINCT match_key) FROM keyed
    UNION ALL SELECT 'gold/daily_metrics', count(DISTINCT tpep_pickup_datetime::DATE) FROM cleaned
    UNION ALL SELECT 'master/vendors', count(DISTINCT vendorid) FROM trips
    UNION ALL SELECT 'master/payment_types', count(DISTINCT payment_type) FROM trips
"""

LAYER_RECONCILIATION = f"""
    WITH {TRIPS}, fates AS (SELECT *, row_no IN (SELECT row_no FROM cleaned) AS kept FROM checked)
    SELECT loaded_at::DATE AS load_date, count(*) AS bronze_rows, count(*) FILTER (kept) AS cleaned_rows,
        count(*) FILTER (NOT valid) AS quarantined_rows, count(*) FILTER (valid AND NOT kept) AS duplicate_rows,
        coalesce(sum(fare_amount), 0) AS bronze_fare, coalesce(sum(fare_amount) FILTER (kept), 0) AS cleaned_fare,
        coalesce(sum(fare_amount) FILTER (NOT valid), 0) AS quarantined_fare,
        coalesce(sum(fare_amount) FILTER (valid AND NOT kept), 0) AS duplicate_fare
    FROM fates GROUP BY 1
"""

BRONZE_COPY = "SELECT *, 0::BIGINT AS version FROM trips"

VERSIONS_BY_LOAD = """
    SELECT read_by, version::BIGINT AS version, count(row_no) AS trip_count,
        coalesce(sum(fare_amount), 0) AS fare_total,
        max(loaded_at) AS last_loaded_at
    FROM (
        SELECT unnest(['version', 'timestamp']) AS read_by, *
        FROM (VALUES (0, DATE '2025-07-01'), (1, DATE '2025-08-01'), (2, DATE 'infinity')) v(version, until)
    )
    LEFT JOIN trips ON loaded_at < until GROUP BY ALL
"""

CORRECTED_TRIPS = f"WITH {CORRECTIONS}, {_MERGED} SELECT * FROM merged"

CORRECTION_EFFECTS = f"""
    WITH {CORRECTIONS}, {_MERGED}
    SELECT row_no,
        CASE WHEN t.row_no IS NULL THEN 'insert' WHEN m.row_no IS NULL THEN 'delete' ELSE 'update' END AS change_type,
        if(change_type = 'update', concat_ws(',',
            {", ".join(f"if(t.{name} IS DISTINCT FROM m.{name}, '{name}', NULL)" for name in VALIDATED_COLUMNS)}
        ), NULL) AS changed_columns,
        t.fare_amount AS fare_before, m.fare_amount AS fare_after
    FROM trips t FULL JOIN merged m USING (row_no) WHERE changed_columns IS DISTINCT FROM ''
"""

RESTATED_DAYS = f"""
    WITH {TRIPS},
    distinct_trips AS (
        SELECT * EXCLUDE (row_no, loaded_at), bool_or(loaded_at < DATE '2025-08-01') AS early
        FROM checked WHERE valid GROUP BY ALL
    )
    SELECT tpep_pickup_datetime::DATE AS pickup_date, count(*) AS trip_count, sum(fare_amount) AS fare_total,
        count(*) FILTER (early) AS previous_count, coalesce(sum(fare_amount) FILTER (early), 0) AS previous_fare_total,
        CASE WHEN previous_count = 0 THEN 'new' WHEN trip_count > previous_count THEN 'restated'
             ELSE 'unchanged' END AS status
    FROM distinct_trips GROUP BY 1
"""


def _build_gold_metrics_sql(trips_table: str) -> str:
    return f"""
        WITH {TRIPS.replace("FROM trips", f"FROM {trips_table}")}
        SELECT 'daily_metrics' AS table_name, tpep_pickup_datetime::DATE AS pickup_date, NULL::BIGINT AS locationid,
            count(*) AS trips, sum(fare_amount) AS fares
        FROM cleaned GROUP BY 2
        UNION ALL
        SELECT 'zone_analytics', NULL, golden_id, count(row_no), sum(fare_amount)
        FROM crosswalk LEFT JOIN cleaned ON locationid = pulocationid GROUP BY golden_id
    """


GOLD_BEFORE_AND_AFTER = f"""
    WITH {ZONES}, {CORRECTIONS}, {_MERGED},
    figures AS (
        SELECT *, false AS corrected FROM ({_build_gold_metrics_sql("trips")})
        UNION ALL SELECT *, true FROM ({_build_gold_metrics_sql("merged")})
    )
    SELECT table_name, pickup_date, locationid,
        coalesce(sum(trips) FILTER (NOT corrected), 0)::BIGINT AS previous_count,
        coalesce(sum(fares) FILTER (NOT corrected), 0) AS previous_fare_total,
        coalesce(sum(trips) FILTER (corrected), 0)::BIGINT AS trip_count,
        coalesce(sum(fares) FILTER (corrected), 0) AS fare_total
    FROM figures GROUP BY ALL
"""
