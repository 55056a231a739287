"""Per-patient glucose time series: daily summaries, meal responses, and sustained excursions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    avg,
    col,
    count,
    desc,
    desc_nulls_last,
    explode,
    expr,
    lit,
    to_date,
    when,
)

from stewardry.functions.times import time_bucket_index
from stewardry.operators.timelines import collapse_runs
from stewardry.plans.glucose.patients import GLUCOSE
from stewardry.sources.tables import read_table

# Target range in mg/dL, inclusive.
LOW, HIGH = 70, 180

# A longer gap between readings means that the sensor was off.
SENSOR_GAP = timedelta(minutes=15)

MIN_EPISODE = timedelta(minutes=15)
BASELINE_WINDOW = timedelta(minutes=30)
RESPONSE_WINDOW = timedelta(hours=2)

# Negated timestamp, used as a tie-breaker so that max() picks the earliest of equal values.
_REVERSE_TIME_ORDER_SQL = "TIMESTAMP_NTZ '1970-01-01' - timeof"


def glucose_level_sql(glucose_col: str) -> str:
    """Return a SQL expression that yields 'low' or 'high' outside the target range, and null within it."""
    return f"CASE WHEN {glucose_col} < {LOW} THEN 'low' WHEN {glucose_col} > {HIGH} THEN 'high' END"


def read_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated readings with no null fields. Different values at the same timestamp are all kept."""
    return read_table(spark, data_dir, "glucose_readings").dropna().distinct()


def read_distinct_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated food log entries that have a patient ID and a timestamp."""
    return (
        read_table(spark, data_dir, "foodlog")
        .dropna(subset=["patientid", "timeof"])
        .distinct()
    )


def patient_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean glucose, share of in-range readings and food totals per patient and day."""
    foods = read_distinct_foods(spark, data_dir).select(
        "patientid", "timeof", "calorie", "total_carb"
    )
    events = read_distinct_readings(spark, data_dir).unionByName(
        foods, allowMissingColumns=True
    )
    return events.groupBy("patientid", to_date("timeof").alias("log_date")).agg(
        count(GLUCOSE).alias("readings"),
        avg(GLUCOSE).alias("mean_glucose"),
        expr(f"avg(int({GLUCOSE} BETWEEN {LOW} AND {HIGH})) AS in_range_share"),
        expr(f"count_if({GLUCOSE} IS NULL) AS food_rows"),
        F.sum("calorie").alias("calories"),
        F.sum("total_carb").alias("carbs"),
    )


def meal_glucose_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meal's baseline (previous 30 minutes) and its reading count, peak and rise (next two hours).

    A range join of meals to readings would be quadratic for a patient with many of both. Instead, time is split into
    buckets the size of the response window, so each window spans the end of the meal's bucket and the start of the
    next. Each meal adds a marker row to both buckets, and one to the previous bucket for its baseline. Running
    aggregates over each bucket then compute the values for all markers in one forward and one backward pass.
    """
    bucket = time_bucket_index(col("timeof"), RESPONSE_WINDOW).alias("block")
    offset = col("offset")
    readings = read_distinct_readings(spark, data_dir).select(
        "patientid",
        bucket,
        "timeof",
        expr(f"struct(timeof AS taken_at, {GLUCOSE} AS value) AS by_time"),
        expr(
            f"struct({GLUCOSE} AS value, {_REVERSE_TIME_ORDER_SQL} AS earliness, timeof AS taken_at) AS by_value"
        ),
    )

    meals = (
        read_distinct_foods(spark, data_dir)
        .groupBy("patientid", "timeof")
        .agg(F.sum("total_carb").alias("carbs"))
    )
    markers = meals.select(
        "*", bucket, explode(lit([-1, 0, 1])).alias("offset")
    ).select(
        "patientid",
        expr("block + offset AS block"),
        when(offset == 1, col("timeof") + lit(RESPONSE_WINDOW))
        .otherwise(col("timeof"))
        .alias("timeof"),
        col("timeof").alias("meal_at"),
        "carbs",
        "offset",
    )

    # On timestamp ties, markers sort after readings in the forward window and before them in the backward window.
    bucket_window = Window.partitionBy("patientid", "block")
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    forward_window = bucket_window.orderBy(
        asc("timeof"), asc_nulls_first("offset")
    ).rowsBetween(*running_frame)
    backward_window = bucket_window.orderBy(
        desc("timeof"), desc_nulls_last("offset")
    ).rowsBetween(*running_frame)

    def apply_response_window(agg_expr: Column) -> Column:
        return when(offset == 0, agg_expr.over(backward_window)).when(
            offset == 1, agg_expr.over(forward_window)
        )

    windowed_events = readings.unionByName(
        markers, allowMissingColumns=True
    ).withColumns(
        {
            "before": when(offset <= 0, F.max("by_time").over(forward_window)),
            "highest": apply_response_window(F.max("by_value")),
            "readings": apply_response_window(count("by_value")),
        }
    )
    meal_stats = (
        windowed_events.dropna(subset="offset")
        .groupBy("patientid", "meal_at", "carbs")
        .agg(
            F.max("before").alias("before"),
            F.max("highest").alias("highest"),
            F.sum("readings").alias("readings"),
        )
    )
    baseline = when(
        col("before.taken_at") >= col("meal_at") - lit(BASELINE_WINDOW),
        col("before.value"),
    )
    return meal_stats.withColumn("baseline", baseline).selectExpr(
        "patientid",
        "meal_at",
        "carbs",
        "baseline",
        "readings",
        "highest.value AS peak",
        "highest.taken_at AS peak_at",
        "highest.value - baseline AS rise",
    )


def glucose_excursion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's runs of consecutive low or consecutive high readings that last at least 15 minutes."""
    readings = read_table(spark, data_dir, "glucose_readings").dropna()
    max_readings = readings.groupBy("patientid", "timeof").agg(
        F.max(GLUCOSE).alias("highest")
    )
    events = max_readings.selectExpr(
        "*",
        "highest AS lowest",
        "1L AS readings",
        f"{glucose_level_sql('highest')} AS kind",
    )
    aggregations = {"readings": F.sum, "lowest": F.min, "highest": F.max}
    runs = collapse_runs(
        events, "patientid", "timeof", ["kind"], SENSOR_GAP, aggregations
    )
    episodes = runs.filter(
        col("kind").isNotNull()
        & (col("ended_at") >= col("started_at") + lit(MIN_EPISODE))
    )
    return episodes.selectExpr(
        "patientid",
        "started_at",
        "ended_at",
        "kind",
        "readings",
        "IF(kind = 'low', lowest, highest) AS extreme_value",
    )
