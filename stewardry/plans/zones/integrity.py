"""Referential integrity checks between trips and the exact-match zone master. Null ids count as one orphan id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, expr, struct

from stewardry.operators.dedup import distinct_ids, with_duplicate_group_stats
from stewardry.operators.joins import lookup, with_exists_flag
from stewardry.plans.zones.master import EXACT_KEY, deduplicate_zones
from stewardry.sources.lake import Lake
from stewardry.sources.scratch import materialize
from stewardry.sources.tables import read_table, read_zones


def explode_trip_endpoints(trips: DataFrame, *extra_columns: str) -> DataFrame:
    """Return two rows per trip with locationid, is_pickup and counts_trip (true once per distinct id in the trip)."""
    stack_args = "2, pulocationid, true, true, dolocationid, false, NOT dolocationid <=> pulocationid"
    return trips.selectExpr(
        f"stack({stack_args}) AS (locationid, is_pickup, counts_trip)", *extra_columns
    )


def count_zone_id_usage(trips: DataFrame) -> DataFrame:
    """Return pickups, dropoffs and trip_count (trips with the id at either end) for each zone id in trips."""
    return (
        explode_trip_endpoints(trips)
        .groupBy("locationid")
        .agg(
            count_if("is_pickup").alias("pickups"),
            count_if(~col("is_pickup")).alias("dropoffs"),
            count_if("counts_trip").alias("trip_count"),
        )
    )


def check_integrity(trips: DataFrame, master: DataFrame, lake: Lake) -> DataFrame:
    """Store the orphan ids and return one row of counts with a status. The trips are scanned once."""
    used_ids = distinct_ids(explode_trip_endpoints(trips), "locationid").selectExpr(
        "locationid", "true AS used"
    )
    grouped_ids = used_ids.union(
        master.selectExpr("locationid", "false AS used")
    ).groupBy("locationid")
    id_flags = materialize(
        grouped_ids.agg(
            bool_or("used").alias("used"), expr("bool_or(NOT used) AS in_master")
        ),
        "ids",
    )
    lake.replace(
        "review/orphan_ids", id_flags.filter("NOT in_master").select("locationid")
    )
    return id_flags.selectExpr(
        "count_if(used) AS used_ids",
        "count_if(in_master) AS master_ids",
        "count_if(NOT in_master) AS orphan_ids",
        "count_if(NOT used) AS unused_ids",
        "IF(count_if(NOT in_master) = 0, 'SUCCESS', 'ALERT') AS status",
    )


def zone_integrity_report(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Check that every zone id used by trips is in the deduplicated master; return counts and SUCCESS or ALERT."""
    master = deduplicate_zones(read_zones(spark, data_dir))
    return check_integrity(
        read_table(spark, data_dir, "trips"), master, Lake(spark, lake_root)
    )


def orphan_location_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids used by trips but missing from the master, with the cause, surviving id and trip counts."""
    zones = with_duplicate_group_stats(
        read_zones(spark, data_dir), EXACT_KEY, "locationid"
    )
    surviving_ids = zones.selectExpr("locationid", "first_id AS kept_id")
    usage = lookup(
        count_zone_id_usage(read_table(spark, data_dir, "trips")),
        surviving_ids,
        ["locationid"],
    )
    return usage.filter("kept_id IS NULL OR kept_id != locationid").selectExpr(
        "locationid",
        "IF(locationid IS NULL, 'missing', IF(kept_id IS NULL, 'unknown', 'dropped_duplicate')) AS cause",
        "kept_id",
        "pickups",
        "dropoffs",
        "trip_count",
    )


def unused_master_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return master zones that no trip references, and whether trips reference one of their dropped duplicates."""
    used_ids = (
        explode_trip_endpoints(read_table(spark, data_dir, "trips"))
        .select("locationid")
        .distinct()
    )
    flagged_zones = with_exists_flag(
        read_zones(spark, data_dir), "locationid", used_ids, "used"
    )
    groups = flagged_zones.groupBy(*EXACT_KEY).agg(
        F.min(struct("locationid", "service_zone", "used")).alias("kept"),
        bool_or("used").alias("used_via_duplicate"),
    )
    unused_zones = groups.filter("NOT kept.used")
    return unused_zones.select(
        "kept.locationid",
        "borough",
        "zone_name",
        "kept.service_zone",
        "used_via_duplicate",
    )
