"""DuckDB SQL equivalents of the governance jobs."""

from stewardry.plans.equivalent_sql import ZONES
from stewardry.plans.lake.layers import LAKE_TABLES
from stewardry.sources.tables import COLUMNS

_ENTRIES = "entries AS (SELECT * REPLACE (lower(trim(column_name, ' ')) AS column_name) FROM data_dictionary)"

_PROTECTED_COLUMNS = [name for name in COLUMNS["trips"] if name != "row_no"]

COLUMN_PROFILES = f"WITH {ZONES} " + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, {ordinal} AS ordinal, '{dtype}' AS data_type,
        count(*) AS row_count, count({name}) AS non_null, count(DISTINCT {name}) AS distinct_count
    FROM {relation}
    """
    for table, relation in (("trips", "trips"), ("zone_lookup", "zones"))
    for ordinal, (name, dtype) in enumerate(COLUMNS[table].items(), start=1)
)

DICTIONARY_COVERAGE = f"""
    WITH {_ENTRIES},
    nulls AS (
        UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM trips) ON COLUMNS(*) INTO NAME column_name VALUE null_count
    )
    SELECT column_name,
        CASE WHEN null_count IS NULL THEN 'stale' WHEN count(e.column_name) = 0 THEN 'undocumented'
             ELSE 'documented' END AS status,
        count(e.column_name) AS entries, count(*) FILTER (regexp_matches(business_owner, '[^ ]')) > 0 AS has_owner,
        count(*) FILTER (regexp_matches(data_steward, '[^ ]')) > 0 AS has_steward, null_count
    FROM nulls FULL JOIN entries e USING (column_name) GROUP BY 1, null_count
"""

RESTRICTED_TRIPS = f"""
    WITH {_ENTRIES},
    released AS (
        SELECT column_name
        FROM entries GROUP BY 1 HAVING count(*) = count(*) FILTER (lower(trim(sensitivity_level, ' ')) = 'low')
    )
    SELECT row_no, {", ".join(f"if('{name}' IN (FROM released), {name}, NULL) AS {name}" for name in _PROTECTED_COLUMNS)}
    FROM trips
"""

PURGED_TRIPS = """
    SELECT row_no, expired, if(expired, NULL, vendorid) AS vendorid,
        if(expired, NULL, tpep_pickup_datetime) AS tpep_pickup_datetime,
        if(expired, NULL, tpep_dropoff_datetime) AS tpep_dropoff_datetime, pulocationid, dolocationid,
        if(expired, NULL, fare_amount) AS fare_amount
    FROM (SELECT *, coalesce(tpep_pickup_datetime, loaded_at) < TIMESTAMP '2025-07-15' AS expired FROM trips)
"""

OBJECT_EXPIRY = """
    SELECT object_key, size_bytes, last_modified + INTERVAL 30 DAY AS expires_at,
        expires_at <= TIMESTAMP '2025-09-01' AS expired
    FROM lake_objects WHERE starts_with(object_key, 'day-2/')
"""

TAG_AUDIT = """
    WITH objects AS (
        SELECT if(contains(object_key, '/'), split_part(object_key, '/', 1), '') AS folder, size_bytes,
            coalesce([tag.tag_key FOR tag IN tags IF regexp_matches(tag.tag_value, '[^ ]')], []) AS keys
        FROM lake_objects WHERE NOT ends_with(object_key, '/')
    )
    SELECT folder, count(*) AS object_count, sum(size_bytes)::BIGINT AS total_bytes,
        count(*) FILTER (NOT list_contains(keys, 'Owner')) AS no_owner,
        count(*) FILTER (NOT list_contains(keys, 'Classification')) AS no_classification,
        count(*) FILTER (NOT list_contains(keys, 'Domain')) AS no_domain,
        count(*) FILTER (list_has_all(keys, ['Owner', 'Classification', 'Domain'])) AS compliant
    FROM objects GROUP BY 1
"""

FOLDER_INVENTORY = f"""
    WITH objects AS (
        SELECT *, NOT ends_with(object_key, '/') AS is_data,
            coalesce(array_to_string(string_split(object_key, '/')[:-2][:2], '/'), '') AS folder
        FROM lake_objects
    )
    SELECT folder,
        CASE WHEN expected IS NULL THEN 'unexpected' WHEN count(object_key) = 0 THEN 'missing'
             WHEN count(*) FILTER (is_data) = 0 THEN 'empty' ELSE 'ok' END AS status,
        count(*) FILTER (is_data) AS object_count, coalesce(sum(size_bytes) FILTER (is_data), 0)::BIGINT AS total_bytes,
        count(*) FILTER (is_data AND size_bytes < 1024 * 1024) AS small_objects,
        max(last_modified) FILTER (is_data) AS last_modified
    FROM objects FULL JOIN (SELECT unnest({list(LAKE_TABLES)}) AS folder, true AS expected) USING (folder)
    GROUP BY folder, expected
"""

REFERENCE_FITS = """
    WITH cells AS (
        UNPIVOT (SELECT vendorid, passenger_count, ratecodeid, pulocationid, dolocationid, payment_type FROM trips)
        ON COLUMNS(*) INTO NAME column_name VALUE code
    ),
    sets AS (
        SELECT 'zone_lookup' AS key_set, locationid AS code FROM zone_lookup
        UNION ALL SELECT 'code_lists/' || code_set, code FROM code_lists
    ),
    fits AS (
        SELECT column_name, key_set, count(DISTINCT code) AS matched_values, count(*) AS matched_rows,
            count(*) / (SELECT count(*) FROM cells c WHERE c.column_name = cells.column_name) AS row_coverage,
            count(DISTINCT code) / (SELECT count(*) FROM sets s WHERE s.key_set = sets.key_set) AS key_usage
        FROM cells JOIN sets USING (code) GROUP BY column_name, key_set
    )
    SELECT *, rank() OVER (PARTITION BY column_name ORDER BY row_coverage * key_usage DESC) = 1 AS best_fit FROM fits
"""

TRIPS_PURGED_BY_DICTIONARY = f"""
    WITH entries AS (
        SELECT lower(trim(column_name, ' ')) AS name,
            try_cast(regexp_extract(lower(trim(retention_policy, ' ')), '^([0-9]{{1,3}}) years?$', 1) AS INT) AS kept
        FROM data_dictionary
    ),
    cutoffs AS (
        SELECT name, TIMESTAMP '2032-07-15' - to_years(max(kept)) AS cutoff
        FROM entries GROUP BY name HAVING count(kept) = count(*)
    ),
    judged AS (
        SELECT *, (SELECT list(name) FROM cutoffs WHERE coalesce(tpep_pickup_datetime, loaded_at) < cutoff) AS due
        FROM trips
    )
    SELECT row_no, {", ".join(f"if(list_contains(due, '{name}'), NULL, {name}) AS {name}" for name in _PROTECTED_COLUMNS)},
        {" + ".join(f"if(list_contains(due, '{name}') AND j.{name} IS NOT NULL, 1, 0)" for name in _PROTECTED_COLUMNS)}
            AS erased_values
    FROM judged j
"""
