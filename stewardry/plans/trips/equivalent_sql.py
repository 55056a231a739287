"""DuckDB SQL equivalents of the trip jobs."""

from stewardry.plans.equivalent_sql import CORRECTIONS, TRIPS, ZONES

_RULES = {
    "vendor_valid": "vendorid IS NULL",
    "pickup_zone_exists": "pulocationid IS NULL",
    "dropoff_zone_exists": "dolocationid IS NULL",
    "pickup_time_valid": "tpep_pickup_datetime IS NULL",
    "dropoff_after_pickup": "tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL",
    "fare_non_negative": "fare_amount IS NULL",
}

RULE_VIOLATIONS = f"WITH {TRIPS} " + " UNION ALL ".join(f"""
    SELECT '{rule}' AS rule_name, count(*) AS checked, count(*) FILTER (NOT {rule}) AS violations,
        count(*) FILTER ({null_condition}) AS null_violations, violations = 0 AS passed
    FROM checked
    """ for rule, null_condition in _RULES.items())

FAILING_TRIPS = f"""
    WITH {TRIPS}
    SELECT row_no, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, fare_amount,
        concat_ws(',', {", ".join(f"if({rule}, NULL, '{rule}')" for rule in _RULES)}) AS failed_rules
    FROM checked WHERE NOT valid
"""

VENDOR_SCORECARD = f"""
    WITH {TRIPS},
    days AS (
        SELECT vendorid, loaded_at::DATE AS load_date, count(*) AS trip_count,
            count(*) FILTER (NOT valid) AS invalid_count
        FROM checked GROUP BY ALL
    ),
    rates AS (
        SELECT *, invalid_count / trip_count AS invalid_rate,
            (SELECT sum(p.invalid_count) / sum(p.trip_count) FROM days p
             WHERE p.vendorid IS NOT DISTINCT FROM d.vendorid
                 AND d.load_date - p.load_date BETWEEN 1 AND 7) AS prior_rate
        FROM days d
    )
    SELECT *, coalesce(invalid_count >= 5 AND invalid_rate > 2 * prior_rate, false) AS alert FROM rates
"""

CODES_IN_USE = """
    WITH used AS (
        SELECT unnest(['vendor', 'rate_code', 'payment_type']) AS code_set,
            unnest([vendorid, ratecodeid, payment_type]) AS code
        FROM trips
    )
    SELECT code_set, code, l.code IS NOT NULL AS listed, label, count(*) AS trip_count
    FROM used LEFT JOIN code_lists l USING (code_set, code) WHERE code IS NOT NULL GROUP BY ALL
"""

CODE_DRIFT = """
    WITH codes AS (
        SELECT date_trunc('week', loaded_at)::DATE AS week_start,
            unnest(['vendorid', 'ratecodeid', 'payment_type']) AS column_name,
            unnest([vendorid, ratecodeid, payment_type]) AS code
        FROM trips
    ),
    shares AS (
        SELECT *, trips / sum(trips) OVER (PARTITION BY week_start, column_name) AS share,
            min(week_start) OVER (PARTITION BY column_name, code) AS first_week
        FROM (SELECT *, count(*) AS trips FROM codes GROUP BY ALL)
    ),
    moves AS (
        SELECT week_start, column_name, sum(share) AS moved
        FROM (SELECT week_start, column_name, code, share FROM shares
              UNION ALL SELECT week_start + 7, column_name, code, -share FROM shares)
        GROUP BY week_start, column_name, code
    )
    SELECT week_start, column_name, sum(trips)::BIGINT AS trip_count,
        if(week_start - 7 IN (SELECT week_start FROM shares),
           (SELECT sum(abs(moved)) / 2 FROM moves m
            WHERE m.week_start = s.week_start AND m.column_name = s.column_name),
           NULL) AS distance,
        count(code) FILTER (first_week = week_start) AS new_codes
    FROM shares s GROUP BY week_start, column_name
"""

CORRECTION_VERDICTS = f"WITH {CORRECTIONS} SELECT correction_id, pickup_at, dropoff_at, verdict FROM judged"

REVERSAL_PAIRS = """
    WITH numbered AS (
        SELECT row_no, fare_amount,
            (vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid)::VARCHAR AS ride,
            row_number() OVER (PARTITION BY ride, fare_amount ORDER BY row_no) AS turn
        FROM trips
    )
    SELECT r.row_no, r.fare_amount, o.row_no AS original_row_no
    FROM numbered r LEFT JOIN numbered o ON (o.ride, o.turn, o.fare_amount) = (r.ride, r.turn, -r.fare_amount)
    WHERE r.fare_amount < 0
"""

BOROUGH_FLOWS = f"""
    WITH {ZONES}, {TRIPS}
    SELECT o.plain_borough AS origin, d.plain_borough AS destination, count(*) AS trip_count,
        coalesce(sum(fare_amount), 0) AS fare_total
    FROM cleaned JOIN keyed o ON o.locationid = pulocationid JOIN keyed d ON d.locationid = dolocationid
    GROUP BY CUBE (origin, destination)
"""

TOP_ZONES = f"""
    WITH {ZONES},
    counted AS (
        SELECT golden_id AS locationid, plain_borough AS borough, count(*) AS pickups
        FROM trips JOIN crosswalk ON crosswalk.locationid = pulocationid GROUP BY ALL
    )
    SELECT *, rank() OVER (PARTITION BY borough ORDER BY pickups DESC) AS zone_rank,
        pickups / sum(pickups) OVER (PARTITION BY borough) AS borough_share
    FROM counted QUALIFY zone_rank <= 3
"""

FREQUENT_ROUTES = """
    SELECT pulocationid, dolocationid, count(*) AS trip_estimate, (sum(count(*)) OVER ())::BIGINT AS total_trips
    FROM trips WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    GROUP BY pulocationid, dolocationid QUALIFY trip_estimate * 1000 >= total_trips
"""
