"""Statistics and rankings per patient and gender. Readings are pre-aggregated per patient before joins."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc_nulls_first,
    expr,
    hour,
    lit,
    to_date,
    when,
)

from stewardry.functions.numbers import rounded_mean
from stewardry.functions.text import blank_to_null, normalize
from stewardry.functions.times import timestamp_ntz_literal
from stewardry.operators.joins import lookup
from stewardry.operators.ranking import histogram_quantiles, with_rank
from stewardry.sources.tables import read_table

GLUCOSE = "glucosevaluemgdl"

DAY_PROFILE_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def _totals_per_patient(readings: DataFrame) -> DataFrame:
    return readings.groupBy("patientid").agg(
        count("*").alias("readings"),
        count(GLUCOSE).alias("measured"),
        F.sum(GLUCOSE).alias("total"),
        F.min(GLUCOSE).alias("min_glucose"),
        F.max(GLUCOSE).alias("max_glucose"),
    )


def patient_glucose_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's mean, minimum and maximum glucose, ordered by maximum descending, nulls first."""
    totals = _totals_per_patient(read_table(spark, data_dir, "glucose_readings"))
    mean = rounded_mean(col("total"), col("measured")).alias("avg_glucose")
    stats = totals.select("patientid", mean, "min_glucose", "max_glucose")
    return stats.orderBy(desc_nulls_first("max_glucose"), "patientid")


def gender_glucose_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reading count and mean glucose per raw gender value, ordered by mean ascending.

    Patients are not deduplicated, so one listed twice is counted twice. reading_count excludes null genders, so the
    null group has a mean but a count of 0.
    """
    totals = _totals_per_patient(read_table(spark, data_dir, "glucose_readings"))
    patients = read_table(spark, data_dir, "demography").dropna(subset="patientid")
    return (
        lookup(patients, totals, ["patientid"], "inner")
        .groupBy("gender")
        .agg(
            expr("sum(IF(gender IS NULL, 0, readings)) AS reading_count"),
            rounded_mean(F.sum("total"), F.sum("measured")).alias("avg_glucose"),
        )
        .orderBy(asc_nulls_last("avg_glucose"))
    )


def glucose_rank_by_gender(
    spark: SparkSession,
    data_dir: str,
    day: date | str = "2020-02-13",
    readings_table: str | None = None,
    demography_table: str | None = None,
) -> DataFrame:
    """Rank one day's readings within each gender by glucose descending, nulls first.

    Pass ``readings_table`` or ``demography_table`` to read that input from a catalog table, optionally
    schema-qualified, instead of from ``data_dir``.
    """
    readings = (
        spark.table(readings_table)
        if readings_table
        else read_table(spark, data_dir, "glucose_readings")
    )
    patients = (
        spark.table(demography_table)
        if demography_table
        else read_table(spark, data_dir, "demography")
    )
    start = timestamp_ntz_literal(day)
    day_readings = readings.filter(
        (col("timeof") >= start) & (col("timeof") < start + lit(timedelta(days=1)))
    )
    joined = day_readings.join(patients, "patientid").select(
        "patientid", "gender", GLUCOSE
    )
    return with_rank(joined, ["gender"], GLUCOSE, "glucose_rank")


def patient_daily_peak_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank patients by peak glucose within each day and gender."""
    readings = (
        read_table(spark, data_dir, "glucose_readings")
        .dropna()
        .withColumn("reading_date", to_date("timeof"))
    )
    peaks = readings.groupBy("patientid", "reading_date").agg(
        F.max(GLUCOSE).alias("peak_glucose")
    )
    joined = lookup(
        peaks,
        read_table(spark, data_dir, "demography").distinct(),
        ["patientid"],
        "inner",
    )
    ranked = with_rank(
        joined, ["reading_date", "gender"], "peak_glucose", "patient_rank"
    )
    return ranked.select(
        "reading_date", "gender", "patientid", "peak_glucose", "patient_rank"
    )


def patient_food_log(spark: SparkSession, data_dir: str, patient: int = 1) -> DataFrame:
    """Return one patient's raw food log entries, ordered by time, nulls last."""
    entries = read_table(spark, data_dir, "foodlog").filter(col("patientid") == patient)
    return entries.orderBy(asc_nulls_last("timeof"), "logged_food", "calorie")


def patient_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each patient id's row count per table and its status: no_id, orphan, conflict, duplicate, unused or ok."""
    patient_refs = (
        read_table(spark, data_dir, "demography")
        .selectExpr("patientid", "'listed' AS source", "gender")
        .union(
            read_table(spark, data_dir, "glucose_readings").selectExpr(
                "patientid", "'reading'", "NULL"
            )
        )
        .union(
            read_table(spark, data_dir, "foodlog").selectExpr(
                "patientid", "'food'", "NULL"
            )
        )
    )
    counts = patient_refs.groupBy("patientid", "source", "gender").count()
    patients = counts.groupBy("patientid").agg(
        expr("sum(IF(source = 'listed', count, 0)) AS demography_rows"),
        expr("sum(IF(source = 'reading', count, 0)) AS reading_rows"),
        expr("sum(IF(source = 'food', count, 0)) AS food_rows"),
        count("gender").alias("genders"),
    )
    status = """
        CASE
            WHEN patientid IS NULL THEN 'no_id'
            WHEN demography_rows = 0 THEN 'orphan'
            WHEN genders > 1 THEN 'conflict'
            WHEN demography_rows > 1 THEN 'duplicate'
            WHEN reading_rows + food_rows = 0 THEN 'unused'
            ELSE 'ok'
        END
    """
    return patients.withColumn("status", expr(status)).drop("genders")


def patient_golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the demography table into one golden record per patient.

    gender is the normalized value shared by all of the patient's records that have one. If they disagree, it is null
    and in_conflict is true, because the table has no timestamp or ordering column to resolve the conflict.
    """
    gender = blank_to_null(normalize("gender"))
    in_conflict = coalesce(F.min(gender) != F.max(gender), lit(False))
    patients = read_table(spark, data_dir, "demography").dropna(subset="patientid")
    return patients.groupBy("patientid").agg(
        when(~in_conflict, F.min(gender)).alias("gender"),
        in_conflict.alias("in_conflict"),
        count("*").alias("source_count"),
    )


def gender_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact glucose percentiles per hour of day and gender, taking gender from the golden record."""
    readings = read_table(spark, data_dir, "glucose_readings").dropna().distinct()
    joined = lookup(
        readings, patient_golden_records(spark, data_dir), ["patientid"], "inner"
    )
    histograms = joined.groupBy("gender", hour("timeof").alias("hour"), GLUCOSE).count()
    profile = histogram_quantiles(
        histograms, ["gender", "hour"], GLUCOSE, DAY_PROFILE_QUANTILES
    )
    return profile.withColumnRenamed("count", "readings")
