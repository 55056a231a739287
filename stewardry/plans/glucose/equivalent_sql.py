"""DuckDB reference queries for the glucose jobs."""

from stewardry.plans.equivalent_sql import normalized

READINGS = """
    readings AS (
        SELECT DISTINCT patientid, timeof, glucosevaluemgdl AS value FROM glucose_readings WHERE COLUMNS(*) IS NOT NULL
    )
"""

_FOODS = "foods AS (SELECT DISTINCT * FROM foodlog WHERE patientid IS NOT NULL AND timeof IS NOT NULL)"

# Round the mean to two decimal places using integer arithmetic, rounding half away from zero.
_MEAN = """
    (sign(sum(glucosevaluemgdl))
     * ((200 * abs(sum(glucosevaluemgdl)) + count(glucosevaluemgdl)) // (2 * count(glucosevaluemgdl)))
     * 0.01)::DECIMAL(12, 2)
"""

PATIENT_STATS = f"""
    SELECT patientid, {_MEAN} AS avg_glucose, min(glucosevaluemgdl) AS min_glucose, max(glucosevaluemgdl) AS max_glucose
    FROM glucose_readings GROUP BY 1
"""

GENDER_STATS = f"""
    SELECT gender, count(gender) AS reading_count, {_MEAN} AS avg_glucose
    FROM glucose_readings JOIN demography USING (patientid) GROUP BY 1
"""

READING_RANKS = """
    SELECT patientid, gender, glucosevaluemgdl,
        rank() OVER (PARTITION BY gender ORDER BY glucosevaluemgdl DESC NULLS FIRST) AS glucose_rank
    FROM glucose_readings JOIN demography USING (patientid) WHERE timeof::DATE = DATE '2020-02-13'
"""

DAILY_PEAK_RANKS = f"""
    WITH {READINGS}
    SELECT timeof::DATE AS reading_date, gender, patientid, max(value) AS peak_glucose,
        rank() OVER (PARTITION BY reading_date, gender ORDER BY max(value) DESC) AS patient_rank
    FROM readings JOIN demography USING (patientid) GROUP BY 1, 2, 3
"""

FOOD_LOG = "SELECT * FROM foodlog WHERE patientid = 1"

PATIENT_INTEGRITY = """
    WITH ids AS (
        SELECT patientid FROM demography
        UNION SELECT patientid FROM glucose_readings
        UNION SELECT patientid FROM foodlog
    ),
    counted AS (
        SELECT patientid,
            (SELECT count(*) FROM demography t WHERE t.patientid IS NOT DISTINCT FROM ids.patientid) AS demography_rows,
            (SELECT count(*) FROM glucose_readings t
                WHERE t.patientid IS NOT DISTINCT FROM ids.patientid) AS reading_rows,
            (SELECT count(*) FROM foodlog t WHERE t.patientid IS NOT DISTINCT FROM ids.patientid) AS food_rows
        FROM ids
    )
    SELECT *,
        CASE WHEN patientid IS NULL THEN 'no_id' WHEN demography_rows = 0 THEN 'orphan'
             WHEN patientid IN (SELECT patientid FROM demography GROUP BY 1 HAVING count(DISTINCT gender) > 1)
                 THEN 'conflict'
             WHEN demography_rows > 1 THEN 'duplicate' WHEN reading_rows = 0 AND food_rows = 0 THEN 'unused'
             ELSE 'ok' END AS status
    FROM counted
"""

DAILY_SUMMARIES = f"""
    WITH {READINGS}, {_FOODS}
    SELECT patientid, log_date, coalesce(readings, 0) AS readings, mean_glucose, in_range_share,
        coalesce(food_rows, 0) AS food_rows, calories, carbs
    FROM (SELECT patientid, timeof::DATE AS log_date, count(*) AS readings, avg(value) AS mean_glucose,
                 count(*) FILTER (value BETWEEN 70 AND 180) / count(*) AS in_range_share FROM readings GROUP BY ALL)
    FULL JOIN (SELECT patientid, timeof::DATE AS log_date, count(*) AS food_rows, sum(calorie) AS calories,
                      sum(total_carb) AS carbs FROM foods GROUP BY ALL) USING (patientid, log_date)
"""

MEAL_RESPONSES = f"""
    WITH {READINGS}, {_FOODS},
        meals AS (SELECT patientid, timeof AS meal_at, sum(total_carb) AS carbs FROM foods GROUP BY ALL)
    SELECT m.patientid, meal_at, carbs,
        first(value ORDER BY timeof DESC, value DESC) FILTER (timeof <= meal_at) AS baseline,
        count(*) FILTER (timeof > meal_at) AS readings, max(value) FILTER (timeof > meal_at) AS peak,
        first(timeof ORDER BY value DESC, timeof) FILTER (timeof > meal_at) AS peak_at, peak - baseline AS rise
    FROM meals m LEFT JOIN readings r
        ON r.patientid = m.patientid AND timeof BETWEEN meal_at - INTERVAL 30 MINUTE AND meal_at + INTERVAL 2 HOUR
    GROUP BY m.patientid, meal_at, carbs
"""

EXCURSION_EPISODES = f"""
    WITH {READINGS},
    instants AS (
        SELECT patientid, timeof, max(value) AS value,
            CASE WHEN max(value) < 70 THEN 'low' WHEN max(value) > 180 THEN 'high' END AS kind
        FROM readings GROUP BY 1, 2
    ),
    marked AS (
        SELECT *,
            NOT coalesce(kind = lag(kind) OVER w AND timeof <= lag(timeof) OVER w + INTERVAL 15 MINUTE, false) AS starts
        FROM instants WINDOW w AS (PARTITION BY patientid ORDER BY timeof)
    )
    SELECT patientid, min(timeof) AS started_at, max(timeof) AS ended_at, kind, count(*) AS readings,
        if(kind = 'low', min(value), max(value)) AS extreme_value
    FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY patientid ORDER BY timeof) AS run FROM marked)
    WHERE kind IS NOT NULL GROUP BY patientid, kind, run HAVING ended_at >= started_at + INTERVAL 15 MINUTE
"""

GOLDEN_PATIENTS = f"""
    SELECT patientid, if(count(DISTINCT plain) = 1, any_value(plain), NULL) AS gender,
        count(DISTINCT plain) > 1 AS in_conflict, count(*) AS source_count
    FROM (SELECT patientid, nullif({normalized("gender")}, '') AS plain FROM demography)
    WHERE patientid IS NOT NULL GROUP BY 1
"""

HOURLY_PERCENTILES = f"""
    WITH {READINGS}
    SELECT gender, hour(timeof)::INT AS hour, count(*) AS readings,
        quantile_disc(value, 0.05) AS p05, quantile_disc(value, 0.25) AS p25, quantile_disc(value, 0.5) AS p50,
        quantile_disc(value, 0.75) AS p75, quantile_disc(value, 0.95) AS p95
    FROM readings JOIN ({GOLDEN_PATIENTS}) USING (patientid) GROUP BY 1, 2
"""
