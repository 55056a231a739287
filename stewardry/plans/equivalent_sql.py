"""Shared SQL fragments for the ``equivalent_sql`` modules.

Those modules define each job's expected output in plain DuckDB SQL, over views named after the input tables. The
queries favor clarity over scalability, and the tests compare each job's output with its reference query.
"""


def normalized(column: str) -> str:
    return rf"coalesce(trim(regexp_replace(replace(lower({column}), 'ς', 'σ'), '[^\p{{L}}0-9 ]', '', 'g')), '')"


MISSING_AS_NULL = ", ".join(
    f"nullif(nullif({c}, 'N/A'), '') AS {c}"
    for c in ("borough", "zone_name", "service_zone")
)

MATCH_KEY = f"{normalized('zone_name')} || '|' || {normalized('borough')}"

ZONES = f"""
    zones AS (SELECT locationid, {MISSING_AS_NULL} FROM zone_lookup),
    keyed AS (SELECT *, {MATCH_KEY} AS match_key, {normalized("borough")} AS plain_borough FROM zones),
    crosswalk AS (SELECT *, min(locationid) OVER (PARTITION BY match_key) AS golden_id FROM keyed),
    exact AS (
        SELECT *, min(locationid) OVER same AS kept_id, count(*) OVER same AS group_size
        FROM zones WINDOW same AS (PARTITION BY zone_name, borough)
    ),
    master AS (SELECT locationid, borough, zone_name, service_zone FROM exact WHERE locationid = kept_id)
"""

UPDATES = f"""
    updates AS (
        SELECT DISTINCT update_id, locationid, op, {MISSING_AS_NULL}, source_system, updated_at
        FROM zone_updates WHERE locationid IS NOT NULL AND op IN ('upsert', 'delete', 'merge')
    )
"""

TRIP_CONTENT = """
    vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid,
    store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount, tip_amount, total_amount
"""

TRIPS = f"""
    flagged AS (
        SELECT *,
            coalesce(vendorid IN (SELECT code FROM code_lists WHERE code_set = 'vendor'), false) AS vendor_valid,
            coalesce(pulocationid IN (SELECT locationid FROM zone_lookup), false) AS pickup_zone_exists,
            coalesce(dolocationid IN (SELECT locationid FROM zone_lookup), false) AS dropoff_zone_exists,
            tpep_pickup_datetime IS NOT NULL AS pickup_time_valid,
            coalesce(tpep_dropoff_datetime > tpep_pickup_datetime, false) AS dropoff_after_pickup,
            coalesce(fare_amount >= 0, false) AS fare_non_negative
        FROM trips
    ),
    checked AS (
        SELECT *, vendor_valid AND pickup_zone_exists AND dropoff_zone_exists AND dropoff_after_pickup
            AND fare_non_negative AS valid
        FROM flagged
    ),
    cleaned AS (
        SELECT row_no, {TRIP_CONTENT}, loaded_at FROM checked WHERE valid
        QUALIFY row_no = min(row_no) OVER (PARTITION BY {TRIP_CONTENT})
    )
"""


def _strict_timestamp_sql(column: str) -> str:
    parsed = f"try_strptime({column}, '%Y-%m-%d %H:%M:%S')"
    return f"CASE WHEN year({parsed}) > 0 AND strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {column} THEN {parsed} END"


CORRECTIONS = f"""
    judged AS (
        SELECT *, {_strict_timestamp_sql("tpep_pickup_datetime")} AS pickup_at,
            {_strict_timestamp_sql("tpep_dropoff_datetime")} AS dropoff_at,
            CASE WHEN NOT coalesce(op IN ('upsert', 'delete'), false) THEN 'bad_op'
                 WHEN row_no IS NULL THEN 'no_row'
                 WHEN op = 'delete' THEN 'ok'
                 WHEN pickup_at IS NULL THEN 'bad_pickup'
                 WHEN dropoff_at IS NULL THEN 'bad_dropoff'
                 WHEN NOT dropoff_at > pickup_at THEN 'bad_order'
                 WHEN NOT coalesce(fare_amount >= 0, false) THEN 'bad_fare'
                 ELSE 'ok' END AS verdict
        FROM (SELECT DISTINCT * FROM trip_corrections)
    )
"""
