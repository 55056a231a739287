"""Streaming jobs for trips. Results are independent of batch boundaries, arrival order and restarts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    lit,
    to_date,
    when,
)

from stewardry.functions.numbers import money_total
from stewardry.functions.times import to_date_string, time_bucket_index, slot_start
from stewardry.operators.changes import filter_new_keys
from stewardry.operators.joins import lookup
from stewardry.operators.quality import filter_invalid_rows
from stewardry.plans.lake.incremental import append_new_trips
from stewardry.plans.lake.layers import BRONZE_TRIPS
from stewardry.plans.trips.quality import TRIP_CONTENT_COLUMNS, read_trip_rules
from stewardry.plans.zones.integrity import explode_trip_endpoints
from stewardry.session import run_concurrently
from stewardry.sources.daily import DailyTable, Extent
from stewardry.sources.scratch import materialize_measuring
from stewardry.sources.tables import PICKUP, read_table, read_zones
from stewardry.sources.versioned import Load
from stewardry.streaming.runner import StreamJob

LATENESS_THRESHOLD = timedelta(hours=24)
CORRECTION_WINDOW = timedelta(days=7)
_HOUR = timedelta(hours=1)

ORPHAN_ALERTS = "alerts/orphan_ids"
FARE_RESTATEMENTS = "review/fare_restatements"


def is_late() -> Column:
    """Flag trips loaded more than ``LATENESS_THRESHOLD`` after pickup. The result never depends on other rows."""
    return col("loaded_at") > col(PICKUP) + lit(LATENESS_THRESHOLD)


def stream_trips_bronze(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    batches: int = 2,
    interval: str | None = None,
) -> DataFrame:
    """Append raw trips to the bronze table exactly once and return its metrics per load date.

    If a batch job backfilled the table before the stream's first run, the backfilled trips are skipped.
    """
    job = StreamJob(spark, "trips_bronze", data_dir, lake_root, batches, interval)
    bronze = job.lake.table(BRONZE_TRIPS)
    stream_commit = next(
        (commit for commit in bronze.commits() if "backfill" in commit.details), None
    )
    backfill_version = (
        stream_commit.details["backfill"]
        if stream_commit
        else bronze.latest() and bronze.commit().version
    )

    def process_batch(batch: DataFrame, load: Load) -> None:
        if backfill_version is not None:
            (min_row_no,) = batch.agg(F.min("row_no")).first()
            batch = filter_new_keys(
                batch,
                bronze.read(backfill_version).filter(col("row_no") >= min_row_no),
                "row_no",
            )
        bronze.compact_if_due()
        bronze.append(batch, merge_schema=True, load=load, backfill=backfill_version)

    job.run(job.read("trips"), process_batch)
    return (
        bronze.read()
        .groupBy(to_date("loaded_at").alias("load_date"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("row_no").alias("distinct_rows"),
            money_total("fare_amount").alias("fare_total"),
            count_if(is_late()).alias("late_rows"),
        )
    )


def stream_trips_cleaned(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    batches: int = 2,
    interval: str | None = None,
) -> DataFrame:
    """Append deduplicated valid trips to a silver table as they arrive, and quarantine invalid trips."""
    job = StreamJob(spark, "trips_cleaned", data_dir, lake_root, batches, interval)
    silver = DailyTable(job.lake, "silver/trips_live", PICKUP)

    def process_batch(batch: DataFrame, load: Load) -> None:
        rules = read_trip_rules(batch, data_dir)
        run_concurrently(
            spark,
            lambda: append_new_trips(silver, batch, rules, load),
            lambda: job.append(
                "quarantine/trips_live", filter_invalid_rows(batch, rules), load
            ),
        )

    job.run(job.read("trips"), process_batch)
    return silver.read().select(*TRIP_CONTENT_COLUMNS)


def stream_hourly_metrics(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    batches: int = 2,
    interval: str | None = None,
) -> DataFrame:
    """Maintain trip and fare totals per pickup hour and borough; late trips are counted and stored separately."""
    job = StreamJob(spark, "hourly_metrics", data_dir, lake_root, batches, interval)
    metrics = job.lake.keyed_table(
        "gold/hourly_metrics", ["hour_start", "borough"], time="hour_start"
    )
    boroughs = read_zones(spark, data_dir).select("locationid", "borough")
    late = is_late()
    aggregations = {"trip_count": F.sum, "fare_total": money_total, "late_count": F.sum}

    def update_metrics(batch: DataFrame, load: Load) -> None:
        hour = slot_start(time_bucket_index(col(PICKUP), _HOUR), _HOUR).alias(
            "hour_start"
        )
        per_zone = batch.groupBy(hour, "pulocationid").agg(
            count_if(~late).alias("trip_count"),
            F.sum(when(~late, col("fare_amount"))).alias("fare_total"),
            count_if(late).alias("late_count"),
        )
        per_borough = lookup(
            per_zone, boroughs, {"pulocationid": "locationid"}
        ).groupBy(*metrics.keys)
        deltas = per_borough.agg(
            *(agg_func(name).alias(name) for name, agg_func in aggregations.items())
        )
        deltas, observed = materialize_measuring(
            deltas, "gains", days=collect_set(to_date_string("hour_start"))
        )
        metrics.accumulate(deltas, aggregations, load, observed["days"])

    def process_batch(batch: DataFrame, load: Load) -> None:
        late_trips = batch.filter(late)
        run_concurrently(
            spark,
            lambda: update_metrics(batch, load),
            lambda: job.append("review/late_trips", late_trips, load),
        )

    job.run(job.read("trips").dropna(subset=PICKUP), process_batch)
    return metrics.read()


def stream_orphan_alerts(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    batches: int = 2,
    interval: str | None = None,
) -> DataFrame:
    """Alert once per zone ID missing from the lookup table, in the batch where it first appears, and count its trips."""
    job = StreamJob(spark, "orphan_alerts", data_dir, lake_root, batches, interval)
    orphans = job.lake.keyed_table("review/orphan_usage", ["locationid"])
    alerts = job.lake.table(ORPHAN_ALERTS)
    known_ids = read_table(spark, data_dir, "zone_lookup").select("locationid")
    usage = (
        explode_trip_endpoints(
            job.read("trips", "pulocationid", "dolocationid", "loaded_at"), "loaded_at"
        )
        .filter("counts_trip AND locationid IS NOT NULL")
        .join(known_ids, "locationid", "left_anti")
        .groupBy("locationid")
        .agg(
            count("*").alias("trip_count"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )

    def process_batch(batch: DataFrame, load: Load) -> None:
        # Don't skip replayed batches: Spark must run them to update its state. Upserting running totals is idempotent.
        orphans.upsert(batch)
        new_alerts = orphans.read().select(
            "locationid", "first_loaded_at", lit(load.sequence).alias("batch")
        )
        new_alerts = (
            new_alerts.join(alerts.read(), "locationid", "left_anti")
            if alerts.latest()
            else new_alerts
        )
        job.append(ORPHAN_ALERTS, new_alerts, load)

    job.run(usage, process_batch, "update")
    return orphans.read()


def stream_correction_matching(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    batches: int = 2,
    interval: str | None = None,
) -> DataFrame:
    """Join trips to corrections issued within a week after the trip was loaded, regardless of arrival order.

    A stream-stream join without a watermark would keep every trip in the state store indefinitely. Instead, both
    sides are stored in daily partitions, and each batch's new rows are joined to nearby partitions of the other side.
    """
    job = StreamJob(
        spark, "correction_matching", data_dir, lake_root, batches, interval
    )
    seen_trips = DailyTable(job.lake, "state/matching_trips", "moment")
    seen_corrections = DailyTable(job.lake, "state/matching_corrections", "moment")

    def join_corrections(trips: DataFrame, corrections: DataFrame) -> DataFrame:
        original_fares = trips.selectExpr(
            "row_no", "moment AS loaded_at", "fare_amount AS fare_before"
        )
        in_window = col("moment").between(
            col("loaded_at"), col("loaded_at") + lit(CORRECTION_WINDOW)
        )
        joined = corrections.join(original_fares, "row_no").filter(in_window)
        return joined.selectExpr(
            "correction_id", "row_no", "op", "fare_before", "fare_amount AS fare_after"
        )

    def process_batch(batch: DataFrame, load: Load) -> None:
        extent = Extent.of(batch, "moment", CORRECTION_WINDOW)
        is_trip = col("correction_id").isNull()
        new_trips, new_corrections = run_concurrently(
            spark,
            lambda: seen_trips.append(
                batch.filter(is_trip).drop("correction_id", "op"), load
            ),
            lambda: seen_corrections.append_new(
                batch.filter(~is_trip), batch.columns, extent, load
            ),
        )
        new_correction_matches = join_corrections(
            seen_trips.read(extent.days), new_corrections
        )
        new_trip_matches = join_corrections(
            new_trips, seen_corrections.read(extent.days)
        )
        job.append(
            FARE_RESTATEMENTS,
            new_correction_matches.union(new_trip_matches).distinct(),
            load,
        )

    trips, corrections = run_concurrently(
        spark,
        lambda: job.read(
            "trips", "row_no", "loaded_at", "fare_amount"
        ).withColumnRenamed("loaded_at", "moment"),
        lambda: job.read(
            "trip_corrections",
            "correction_id",
            "row_no",
            "op",
            "issued_at",
            "fare_amount",
        ),
    )
    corrections = corrections.withColumnRenamed("issued_at", "moment").dropna(
        subset=["row_no", "moment"]
    )
    job.run(trips.unionByName(corrections, allowMissingColumns=True), process_batch)
    return job.lake.read(FARE_RESTATEMENTS)
