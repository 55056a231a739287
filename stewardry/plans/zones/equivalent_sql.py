"""DuckDB SQL queries that return the same results as the zone jobs."""

from stewardry.plans.equivalent_sql import MATCH_KEY, UPDATES, ZONES, normalized
from stewardry.sources.tables import ZONE_TEXT_COLUMNS


def _golden(source_table: str) -> str:
    return f"""
        SELECT match_key, min(locationid) AS locationid,
            first(borough ORDER BY length(borough) DESC NULLS LAST, locationid) AS borough,
            first(zone_name ORDER BY length(zone_name) DESC NULLS LAST, locationid) AS zone_name,
            first(service_zone ORDER BY votes DESC, locationid) AS service_zone,
            count(*) AS source_count
        FROM (SELECT *, count(service_zone) OVER (PARTITION BY match_key, service_zone) AS votes FROM {source_table})
        GROUP BY match_key
    """


_USED_IDS_CTE = "used AS (SELECT pulocationid AS locationid FROM trips UNION SELECT dolocationid FROM trips)"

_CURRENT_ZONES_CTE = """
    deciding AS (
        SELECT * FROM updates
        QUALIFY row_number() OVER (PARTITION BY locationid ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1
    ),
    current AS (
        SELECT *, NULL::BIGINT AS update_id FROM zones WHERE locationid NOT IN (SELECT locationid FROM deciding)
        UNION ALL
        SELECT locationid, borough, zone_name, service_zone, update_id FROM deciding WHERE op = 'upsert'
    )
"""

_DATED_UPDATES_CTE = """
    dated AS (
        SELECT * FROM updates WHERE updated_at IS NOT NULL
        QUALIFY update_id = max(update_id) OVER (PARTITION BY locationid, updated_at)
    )
"""

_SCORED_VALUES_CTE = """
    cells AS (
        SELECT match_key, locationid, count(*) OVER (PARTITION BY match_key) AS source_count,
            unnest(['locationid', 'borough', 'zone_name', 'service_zone']) AS field_name,
            unnest(['MINIMUM', 'MOST_COMPLETE', 'MOST_COMPLETE', 'MOST_FREQUENT']) AS rule_name,
            unnest([locationid::VARCHAR, borough, zone_name, service_zone]) AS value
        FROM keyed
    ),
    scored AS (
        SELECT match_key, field_name, rule_name, source_count, value, min(locationid) AS first_id,
            count(*) AS occurrences,
            CASE rule_name WHEN 'MOST_COMPLETE' THEN length(value) WHEN 'MOST_FREQUENT' THEN count(*) END AS score
        FROM cells WHERE source_count > 1 GROUP BY match_key, field_name, rule_name, source_count, value
    )
"""

_FIELD_UPDATES_CTE = """
    cells AS (
        SELECT update_id, updated_at, source_system, locationid,
            unnest(['borough', 'zone_name', 'service_zone']) AS field_name,
            unnest([borough, zone_name, service_zone]) AS value
        FROM updates WHERE op = 'upsert'
    ),
    statements AS (SELECT *, count(value) OVER (PARTITION BY locationid, field_name, value) AS votes FROM cells)
"""

EXACT_MASTER = f"WITH {ZONES} SELECT * FROM master"

EXACT_DUPLICATES = f"""
    WITH {ZONES}
    SELECT locationid, borough, zone_name, service_zone, group_size, locationid = kept_id AS kept
    FROM exact WHERE group_size > 1
"""

MASTER_TABLES = f"""
    WITH {ZONES}
    SELECT 'zones' AS table_name, locationid AS location_id, zone_name AS name, borough, service_zone FROM master
    UNION SELECT 'boroughs', NULL, borough, NULL, NULL FROM master WHERE borough IS NOT NULL
    UNION SELECT 'service_zones', NULL, service_zone, NULL, NULL FROM master WHERE service_zone IS NOT NULL
"""

BOROUGH_COUNTS = f"WITH {ZONES} SELECT borough, count(*) AS zone_count FROM zones WHERE borough IS NOT NULL GROUP BY 1"

COMPLETENESS_SCORES = f"""
    WITH {ZONES}
    SELECT locationid, (1 + list_count([borough, zone_name, service_zone]))::INT AS filled_fields,
        filled_fields * 25::DOUBLE AS completeness,
        concat_ws(',', if(borough IS NULL, 'borough', NULL), if(zone_name IS NULL, 'zone_name', NULL),
                  if(service_zone IS NULL, 'service_zone', NULL)) AS missing_fields
    FROM zones
"""

GOLDEN_RECORDS = f"WITH {ZONES} {_golden('keyed')}"

GOLDEN_LINEAGE = f"""
    WITH {ZONES}, {_SCORED_VALUES_CTE}
    SELECT match_key, field_name, rule_name, source_count,
        first(value ORDER BY score DESC, first_id) FILTER (value IS NOT NULL) AS chosen_value,
        first(first_id ORDER BY score DESC, first_id) FILTER (value IS NOT NULL) AS source_id,
        coalesce(list(value ORDER BY first_id) FILTER (value IS NOT NULL), []) AS alternatives
    FROM scored GROUP BY ALL
"""

MERGE_SUMMARY = f"""
    WITH {ZONES},
    merged AS (
        SELECT count(*) AS records, count(DISTINCT service_zone) AS service_zones,
            1 + list_count([min(borough), min(zone_name), min(service_zone)]) AS filled
        FROM keyed GROUP BY match_key
    )
    SELECT (SELECT count(*) FROM zones) AS source_records, count(*) AS golden_records,
        (SELECT count(*) FROM zones) - count(*) AS duplicates_merged,
        count(*) FILTER (records > 1) AS merged_groups, coalesce(max(records), 0) AS largest_group,
        count(*) FILTER (service_zones > 1) AS conflict_groups,
        (SELECT avg(1 + list_count([borough, zone_name, service_zone])) * 25 FROM zones) AS completeness_before,
        avg(filled) * 25 AS completeness_after
    FROM merged
"""

ID_CROSSWALK = f"""
    WITH {ZONES} SELECT locationid AS source_id, match_key, golden_id, locationid != golden_id AS retired FROM crosswalk
"""

REMAPPED_TRIPS = f"""
    WITH {ZONES}
    SELECT row_no, pu.golden_id AS golden_pu, dr.golden_id AS golden_do,
        coalesce(golden_pu != pulocationid, false) OR coalesce(golden_do != dolocationid, false) AS remapped,
        golden_pu IS NULL OR golden_do IS NULL AS unresolved
    FROM trips
    LEFT JOIN crosswalk pu ON pu.locationid = pulocationid LEFT JOIN crosswalk dr ON dr.locationid = dolocationid
"""

DUPLICATE_PAIRS = f"""
    WITH {ZONES}
    SELECT a.locationid AS id_a, b.locationid AS id_b, match_key,
        (a.zone_name IS NOT DISTINCT FROM b.zone_name) AND (a.borough IS NOT DISTINCT FROM b.borough) AS identical
    FROM keyed a JOIN keyed b USING (match_key)
    WHERE a.locationid < b.locationid AND {normalized("a.zone_name")} != ''
"""

SURVIVORS_BY_RULE = f"""
    WITH {UPDATES}, {_FIELD_UPDATES_CTE}
    SELECT locationid, field_name, min(value) AS minimum_value, max(value) AS maximum_value,
        any_value(value ORDER BY length(value) DESC, update_id) AS most_complete,
        any_value(value ORDER BY votes DESC, update_id) AS most_frequent,
        any_value(value ORDER BY updated_at DESC NULLS LAST, update_id DESC) AS most_recent,
        any_value(value ORDER BY update_id) AS first_seen, any_value(value ORDER BY update_id DESC) AS last_seen,
        count(DISTINCT value) AS distinct_values
    FROM statements GROUP BY ALL
"""

INTEGRITY_COUNTS = f"""
    WITH {ZONES}, {_USED_IDS_CTE}
    SELECT *, if(orphan_ids = 0, 'SUCCESS', 'ALERT') AS status
    FROM (
        SELECT (SELECT count(*) FROM used) AS used_ids, (SELECT count(*) FROM master) AS master_ids,
            (SELECT count(*) FROM (FROM used EXCEPT SELECT locationid FROM master)) AS orphan_ids,
            (SELECT count(*) FROM (SELECT locationid FROM master EXCEPT FROM used)) AS unused_ids
    )
"""

ORPHAN_IDS = f"""
    WITH {ZONES},
    ends AS (
        SELECT row_no, unnest([pulocationid, dolocationid]) AS locationid, unnest([true, false]) AS is_pickup FROM trips
    )
    SELECT locationid,
        CASE WHEN locationid IS NULL THEN 'missing' WHEN kept_id IS NOT NULL THEN 'dropped_duplicate'
             ELSE 'unknown' END AS cause,
        kept_id, count(*) FILTER (is_pickup) AS pickups, count(*) FILTER (NOT is_pickup) AS dropoffs,
        count(DISTINCT row_no) AS trip_count
    FROM ends ANTI JOIN master USING (locationid) LEFT JOIN exact USING (locationid)
    GROUP BY ALL
"""

UNUSED_ZONES = f"""
    WITH {ZONES}, {_USED_IDS_CTE}
    SELECT *, locationid IN (SELECT kept_id FROM exact JOIN used USING (locationid)) AS used_via_duplicate
    FROM master ANTI JOIN used USING (locationid)
"""

CURRENT_ZONES = f"WITH {ZONES}, {UPDATES}, {_CURRENT_ZONES_CTE} SELECT * FROM current"

CURRENT_GOLDEN_RECORDS = f"""
    WITH {ZONES}, {UPDATES}, {_CURRENT_ZONES_CTE}, rekeyed AS (SELECT *, {MATCH_KEY} AS match_key FROM current)
    SELECT * FROM ({_golden("rekeyed")})
    LEFT JOIN (SELECT match_key, min(locationid) AS previous_id FROM keyed GROUP BY 1) USING (match_key)
"""

VALIDITY_PERIODS = f"""
    WITH {ZONES}, {UPDATES}, {_DATED_UPDATES_CTE},
    states AS (
        SELECT locationid, NULL::TIMESTAMP AS valid_from, [borough, zone_name, service_zone] AS fields FROM zones
        UNION ALL
        SELECT locationid, updated_at, if(op = 'upsert', [borough, zone_name, service_zone], NULL) FROM dated
    ),
    changes AS (
        SELECT * FROM states
        QUALIFY fields IS DISTINCT FROM lag(fields) OVER (PARTITION BY locationid ORDER BY valid_from NULLS FIRST)
    )
    SELECT locationid, fields[1] AS borough, fields[2] AS zone_name, fields[3] AS service_zone, valid_from,
        lead(valid_from) OVER (PARTITION BY locationid ORDER BY valid_from NULLS FIRST) AS valid_to
    FROM changes QUALIFY fields IS NOT NULL
"""

ZONES_AT_PICKUP = f"""
    WITH {ZONES}, {UPDATES}, {_DATED_UPDATES_CTE},
    found AS (
        SELECT row_no, d, z,
            CASE WHEN tpep_pickup_datetime IS NULL THEN 'unknown' WHEN d.op = 'upsert' THEN 'updated'
                 WHEN d.op IS NOT NULL THEN 'retired' WHEN z.locationid IS NOT NULL THEN 'original'
                 ELSE 'unknown' END AS status
        FROM trips ASOF LEFT JOIN dated d ON d.locationid = pulocationid AND tpep_pickup_datetime >= d.updated_at
        LEFT JOIN zones z ON z.locationid = pulocationid
    )
    SELECT row_no, status,
        CASE status WHEN 'updated' THEN d.borough WHEN 'original' THEN z.borough END AS borough,
        CASE status WHEN 'updated' THEN d.zone_name WHEN 'original' THEN z.zone_name END AS zone_name
    FROM found
"""

FINAL_SUCCESSORS = """
    WITH RECURSIVE successors AS (
        SELECT locationid, first(merged_into ORDER BY updated_at DESC NULLS LAST, update_id DESC) AS successor
        FROM zone_updates WHERE op = 'merge' AND locationid IS NOT NULL AND merged_into IS NOT NULL GROUP BY 1
    ),
    ending AS (
        SELECT locationid, successor AS final_id, 1 AS hops FROM successors
        WHERE successor NOT IN (SELECT locationid FROM successors)
        UNION ALL
        SELECT s.locationid, e.final_id, e.hops + 1 FROM successors s JOIN ending e ON s.successor = e.locationid
    )
    SELECT locationid, final_id, hops, final_id IS NULL AS looping,
        coalesce(final_id IN (SELECT locationid FROM zone_lookup), false) AS final_known
    FROM successors LEFT JOIN ending USING (locationid)
"""

TRIPS_WITH_FINAL_ZONES = f"""
    WITH chains AS ({FINAL_SUCCESSORS}),
    ends AS (
        SELECT row_no, side, if(c.locationid IS NULL, id, final_id) AS final,
            CASE WHEN id IS NULL THEN 'missing' WHEN looping THEN 'looping' WHEN NOT looping THEN 'merged'
                 ELSE 'unchanged' END AS status
        FROM (SELECT row_no, unnest(['pu', 'do']) AS side, unnest([pulocationid, dolocationid]) AS id FROM trips)
        LEFT JOIN chains c ON c.locationid = id
    )
    SELECT row_no, max(final) FILTER (side = 'pu') AS final_pu, max(final) FILTER (side = 'do') AS final_do,
        max(status) FILTER (side = 'pu') AS pu_status, max(status) FILTER (side = 'do') AS do_status,
        count(locationid) < 2 AS unresolved
    FROM ends LEFT JOIN zone_lookup ON locationid = final GROUP BY row_no
"""

GOLDEN_RECORDS_AFTER_SPLITS = f"""
    WITH {ZONES},
    ordered AS (
        FROM crosswalk
        LEFT JOIN (SELECT locationid, max(split_id) AS split_id FROM zone_splits GROUP BY 1) USING (locationid)
    ),
    parts AS (SELECT * REPLACE (concat(match_key, '#', split_id) AS match_key) FROM ordered),
    starts AS (SELECT match_key, count(*) AS pickups FROM trips JOIN parts ON locationid = pulocationid GROUP BY 1),
    stops AS (SELECT match_key, count(*) AS dropoffs FROM trips JOIN parts ON locationid = dolocationid GROUP BY 1)
    SELECT g.locationid, golden_id AS previous_id, split_id, g.borough, g.zone_name, g.service_zone, source_count,
        coalesce(pickups, 0) AS pickups, coalesce(dropoffs, 0) AS dropoffs
    FROM ({_golden("parts")}) g LEFT JOIN starts USING (match_key) LEFT JOIN stops USING (match_key)
    JOIN ordered o ON o.locationid = g.locationid
"""

PARSED_ZONE_LINES = """
    WITH split AS (
        SELECT *, regexp_extract(line_text,
            '^([^",]*|"(?:[^"]|"")*"),([^",]*|"(?:[^"]|"")*"),([^",]*|"(?:[^"]|"")*"),([^",]*|"(?:[^"]|"")*")$',
            ['a', 'b', 'c', 'd']) AS raw
        FROM zone_csv_lines WHERE line_no != 1
    ),
    unquoted AS (
        SELECT *, [nullif(nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), ''), 'N/A')
            FOR f IN [raw.a, raw.b, raw.c, raw.d]] AS fields,
            if(regexp_full_match(fields[1], '[0-9]+'), try_cast(fields[1] AS BIGINT), NULL) AS locationid
        FROM split
    )
    SELECT line_id, file_name, locationid IS NOT NULL AS accepted, locationid, if(accepted, fields[2], NULL) AS borough,
        if(accepted, fields[3], NULL) AS zone_name, if(accepted, fields[4], NULL) AS service_zone
    FROM unquoted
"""

DELIVERY_EFFECTS = f"""
    WITH {ZONES},
    compared AS (
        SELECT file_name, accepted, z.locationid IS NOT NULL AS known,
            {" AND ".join(f"d.{field} IS NOT DISTINCT FROM z.{field}" for field in ZONE_TEXT_COLUMNS)} AS same,
            {" AND ".join(f"{normalized(f'd.{field}')} = {normalized(f'z.{field}')}" for field in ZONE_TEXT_COLUMNS)} AS alike
        FROM ({PARSED_ZONE_LINES}) d LEFT JOIN zones z ON z.locationid = d.locationid
    )
    SELECT file_name, count(*) AS lines, count(*) FILTER (NOT accepted) AS rejected,
        count(*) FILTER (accepted AND NOT known) AS new_id, count(*) FILTER (known AND same) AS unchanged,
        count(*) FILTER (known AND alike AND NOT same) AS respelled, count(*) FILTER (known AND NOT alike) AS changed
    FROM compared GROUP BY 1
"""

CANDIDATE_VALUES = f"""
    WITH {ZONES}, {_SCORED_VALUES_CTE}
    SELECT match_key, field_name, rule_name, value, first_id AS source_id, occurrences,
        row_number() OVER (PARTITION BY match_key, field_name ORDER BY score DESC, first_id) = 1 AS chosen
    FROM scored WHERE value IS NOT NULL
"""

SOURCE_AGREEMENT = f"""
    WITH {UPDATES}, {_FIELD_UPDATES_CTE},
    judged AS (
        SELECT *, value IS NOT NULL AND min(value) OVER cell != max(value) OVER cell AS is_contested,
            value = first(value) OVER (cell ORDER BY votes DESC, update_id) AS agrees
        FROM statements WINDOW cell AS (PARTITION BY locationid, field_name)
    )
    SELECT source_system, field_name, count(*) AS statements, count(value) AS filled,
        count(*) FILTER (is_contested) AS contested, avg(agrees::INT) FILTER (is_contested) AS agreement
    FROM judged GROUP BY ALL
"""
