"""Streaming jobs for sensor readings, where a late reading may retract an alert or merge two sessions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    inline,
    sequence,
    struct,
    try_divide,
    when,
)

from stewardry.functions.times import time_bucket_index, slot_start
from stewardry.operators.joins import lookup
from stewardry.operators.timelines import merge_spans
from stewardry.plans.glucose.patients import GLUCOSE
from stewardry.plans.glucose.series import SENSOR_GAP, glucose_level_sql
from stewardry.sources.daily import DailyTable, Extent
from stewardry.sources.versioned import Load, Since
from stewardry.streaming.runner import StreamJob

ALERT_WINDOW = timedelta(minutes=30)
ALERT_SLIDE = timedelta(minutes=10)
MIN_READINGS = 3

# Windows are aggregated by the block they start in, which creates far fewer groups than grouping by window.
_STEPS_PER_BLOCK = 12
_STEPS_PER_PERIOD = ALERT_WINDOW // ALERT_SLIDE
_BLOCK_KEY = ["patientid", "block"]


def assign_to_blocks(readings: DataFrame) -> DataFrame:
    """Add each reading's time step and emit one row per block in which a window containing the reading starts."""
    bucketed = readings.select(
        "patientid",
        GLUCOSE,
        time_bucket_index(col("timeof"), ALERT_SLIDE).alias("step"),
    )
    first, last = (
        floor((col("step") - offset) / _STEPS_PER_BLOCK)
        for offset in (_STEPS_PER_PERIOD - 1, 0)
    )
    return bucketed.withColumn("block", explode(sequence(first, last)))


def compute_window_alerts(blocks: DataFrame) -> DataFrame:
    """Return windows with enough readings and an out-of-range mean, given the output of ``assign_to_blocks``."""

    def aggregate_window(offset: int) -> Column:
        first_step = col("block") * _STEPS_PER_BLOCK + offset
        value = when(
            col("step").between(first_step, first_step + (_STEPS_PER_PERIOD - 1)),
            col(GLUCOSE),
        )
        return struct(
            first_step.alias("step"),
            count(value).alias("readings"),
            F.sum(value).alias("total"),
        )

    windows = blocks.groupBy(*_BLOCK_KEY).agg(
        array(*map(aggregate_window, range(_STEPS_PER_BLOCK))).alias("periods")
    )
    eligible = windows.select(*_BLOCK_KEY, inline("periods")).filter(
        col("readings") >= MIN_READINGS
    )
    means = eligible.withColumns(
        {
            "period_start": slot_start(col("step"), ALERT_SLIDE),
            "mean_glucose": try_divide("total", "readings"),
        }
    )
    kind_expr = f"{glucose_level_sql('mean_glucose')} AS kind"
    return means.selectExpr(
        *_BLOCK_KEY, "period_start", kind_expr, "readings", "mean_glucose"
    ).dropna(subset="kind")


def stream_glucose_alerts(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    batches: int = 2,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a table of 30-minute sliding windows whose mean glucose is too low or too high.

    Each micro-batch recomputes the windows around its new readings and inserts, updates or deletes their alerts.
    """
    job = StreamJob(spark, "glucose_alerts", data_dir, lake_root, batches, interval)
    readings = DailyTable(job.lake, "silver/glucose_readings", "timeof")
    alerts = job.lake.keyed_table(
        "alerts/glucose_periods", [*_BLOCK_KEY, "period_start"], time="period_start"
    )

    def process_batch(batch: DataFrame, load: Load) -> None:
        extent = Extent.of(
            batch, "timeof", ALERT_WINDOW + _STEPS_PER_BLOCK * ALERT_SLIDE
        )
        affected_keys = (
            assign_to_blocks(readings.append_new(batch, batch.columns, extent, load))
            .select(*_BLOCK_KEY)
            .distinct()
        )
        affected_readings = lookup(
            assign_to_blocks(readings.read(extent.days)),
            affected_keys,
            _BLOCK_KEY,
            "left_semi",
        )
        alerts.replace_matching(
            affected_keys, compute_window_alerts(affected_readings), load, extent.days
        )

    job.run(job.read("glucose_readings").dropna(), process_batch)
    return alerts.read().drop("block")


def stream_sensor_sessions(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    batches: int = 2,
    interval: str | None = None,
) -> DataFrame:
    """Sessionize each patient's sensor readings incrementally by merging each micro-batch into the stored sessions.

    Sessions that ended before the earliest day a batch can affect are not read.
    """
    job = StreamJob(spark, "sensor_sessions", data_dir, lake_root, batches, interval)
    seen_timestamps = DailyTable(job.lake, "state/sensor_instants", "timeof")
    sessions = job.lake.keyed_table(
        "gold/sensor_sessions", ["patientid", "ended_at"], time="ended_at"
    )
    dedup_keys = ["patientid", "timeof"]
    span_exprs = ["patientid", "timeof AS started_at", "timeof AS ended_at"]

    def process_batch(batch: DataFrame, load: Load) -> None:
        extent = Extent.of(batch, "timeof", SENSOR_GAP)
        affected_days = Since(min(extent.days)) if extent.days else ()
        # Any reading can raise a session's maximum, but only a previously unseen timestamp increments its count.
        new_timestamps = seen_timestamps.append_new(
            batch.select(*dedup_keys), dedup_keys, extent, load
        )
        spans = batch.selectExpr(
            *span_exprs, "0L AS instants", f"{GLUCOSE} AS max_glucose"
        )
        spans = spans.union(new_timestamps.selectExpr(*span_exprs, "1L", "NULL"))
        patients = batch.select("patientid").distinct()
        if sessions.table.latest():
            spans = spans.unionByName(sessions.read(patients, days=affected_days))
        merged = merge_spans(
            spans, "patientid", SENSOR_GAP, {"instants": F.sum, "max_glucose": F.max}
        )
        sessions.replace_matching(patients, merged, load, affected_days)

    job.run(job.read("glucose_readings").dropna(subset=dedup_keys), process_batch)
    return sessions.read()
