"""Streaming job for zone updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct, when

from stewardry.plans.zones.feed import RECENCY_COLUMNS, get_valid_updates
from stewardry.sources.tables import ZONE_TEXT_COLUMNS
from stewardry.streaming.runner import StreamJob


def get_latest_non_null_fields(updates: DataFrame) -> DataFrame:
    """Return each zone's latest non-null value per field, plus the ID and active flag of its latest update.

    Every aggregate is a maximum, so row order and duplicates have no effect. Supports streaming and batch DataFrames.
    """
    recency = struct(*RECENCY_COLUMNS)
    fields = (
        max_by(field, when(col(field).isNotNull(), recency)).alias(field)
        for field in ZONE_TEXT_COLUMNS
    )
    last_update = [
        max_by("update_id", recency).alias("last_update_id"),
        max_by("active", recency).alias("active"),
    ]
    return get_valid_updates(updates).groupBy("locationid").agg(*fields, *last_update)


def stream_golden_zones(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    batches: int = 2,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a golden record per zone from the change stream; each micro-batch upserts only the affected zones."""
    job = StreamJob(spark, "golden_zones", data_dir, lake_root, batches, interval)
    zones = job.lake.keyed_table("master/zones_live", ["locationid"])
    # Don't skip replayed batches: Spark must run them to update its state. Upserting full records is idempotent.
    job.run(
        get_latest_non_null_fields(job.read("zone_updates")),
        lambda batch, _: zones.upsert(batch),
        "update",
    )
    return zones.read()
