"""Unmerge incorrectly merged zone records according to split requests from data stewards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr

from stewardry.operators.changes import filter_new_keys
from stewardry.operators.dedup import with_duplicate_group_stats
from stewardry.operators.profiling import content_fingerprint
from stewardry.operators.survivorship import merge_records
from stewardry.plans.zones.golden import (
    MATCH_KEY_COLUMNS,
    ZONE_SURVIVORSHIP_RULES,
    with_match_key,
    join_pickup_dropoff_zones,
)
from stewardry.session import run_concurrently
from stewardry.sources.lake import Lake
from stewardry.sources.tables import ZONE_TEXT_COLUMNS, read_table, read_zones
from stewardry.sources.versioned import FILE_COLUMN, Load

SPLITS = "master/zone_splits"
CROSSWALK = "master/stewarded_crosswalk"
GOLDEN_ZONES = "master/stewarded_zones"
STEWARDED_TRIPS = "silver/trips_stewarded"
ZONE_REASSIGNMENTS = "audit/zone_moves"


def _build_crosswalk(zones: DataFrame, splits: DataFrame) -> DataFrame:
    """Map each record to its golden_id and previous_id (the golden id it would have without any splits)."""
    keyed_zones = (
        with_match_key(zones)
        .select("locationid", *MATCH_KEY_COLUMNS)
        .join(splits, "locationid", "left")
    )
    for keys, output_column in (
        (MATCH_KEY_COLUMNS, "previous_id"),
        ([*MATCH_KEY_COLUMNS, "split_id"], "golden_id"),
    ):
        keyed_zones = (
            with_duplicate_group_stats(keyed_zones, keys, "locationid")
            .drop("group_size")
            .withColumnRenamed("first_id", output_column)
        )
    return keyed_zones.drop(*MATCH_KEY_COLUMNS)


def _log_reassignments(lake: Lake) -> None:
    """Idempotently log the records whose golden id changed between the last two crosswalk versions."""
    table = lake.table(CROSSWALK)
    version = table.commit().version
    before = table.read(max(version - 1, 0)).selectExpr(
        "locationid", "golden_id AS old_golden_id"
    )
    after = table.read(version).selectExpr(
        "locationid", "golden_id AS new_golden_id", "split_id"
    )
    reassignments = before.join(after, "locationid").filter(
        "old_golden_id != new_golden_id"
    )
    lake.table(ZONE_REASSIGNMENTS).append(
        reassignments, load=Load("crosswalk", version)
    )


def _remap_trips(lake: Lake, golden_ids: DataFrame) -> None:
    """Rewrite the files that contain trips with stale golden ids."""
    table = lake.table(STEWARDED_TRIPS)
    load = Load("crosswalk", lake.table(CROSSWALK).commit().version)
    base_commit = table.latest()
    if base_commit is None or table.has(load):
        return
    joined_trips = join_pickup_dropoff_zones(
        table.read_folders(base_commit), golden_ids, "right_pu", "right_do"
    )
    stale_trips = joined_trips.filter(
        "golden_pu IS DISTINCT FROM right_pu OR golden_do IS DISTINCT FROM right_do"
    )
    (stale_files,) = stale_trips.agg(collect_set(FILE_COLUMN)).first()
    trips = table.read_files(base_commit, stale_files).drop("golden_pu", "golden_do")
    table.rewrite(
        base_commit,
        stale_files,
        join_pickup_dropoff_zones(trips, golden_ids, "golden_pu", "golden_do"),
        "REPOINT",
        load,
    )


def rebuild_golden_zones(lake: Lake, zones: DataFrame) -> None:
    """Synchronise the crosswalk, golden records and stored trips with the zones and stored splits.

    Idempotent: each table records the inputs it was last built from, so a rerun only completes unfinished writes.
    """
    splits = lake.read(SPLITS)
    load = Load(
        content_fingerprint(zones.unionByName(splits, allowMissingColumns=True))
    )
    crosswalk = lake.replace(CROSSWALK, _build_crosswalk(zones, splits), load)
    golden = merge_records(
        zones.join(crosswalk, "locationid"),
        ["previous_id", "split_id"],
        ZONE_SURVIVORSHIP_RULES,
        "locationid",
    )
    run_concurrently(
        lake.spark,
        lambda: lake.replace(GOLDEN_ZONES, golden, load),
        lambda: _log_reassignments(lake),
        lambda: _remap_trips(lake, crosswalk.select("locationid", "golden_id")),
    )


def _store_new_trips(lake: Lake, trips: DataFrame) -> None:
    table = lake.table(STEWARDED_TRIPS)
    crosswalk = lake.table(CROSSWALK)
    is_initial_load = table.latest() is None
    trips = trips if is_initial_load else filter_new_keys(trips, table.read(), "row_no")
    if is_initial_load or not trips.isEmpty():
        golden_ids = crosswalk.read().select("locationid", "golden_id")
        load = (
            Load("crosswalk", crosswalk.commit().version) if is_initial_load else None
        )
        table.append(
            join_pickup_dropoff_zones(trips, golden_ids, "golden_pu", "golden_do"),
            load=load,
        )


def zone_unmerge(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Apply stewards' split requests, rebuild the golden records, and remap stored trips to the new golden ids.

    Records with the same match key stay merged only if they share the same latest split request or have none.
    Requests are persisted in the lake and still apply after removal from the source. Returns every golden record,
    with its pre-split id and its current pickup and dropoff counts from the stored trips.
    """
    lake = Lake(spark, lake_root)
    zones = read_zones(spark, data_dir)
    split_requests = (
        read_table(spark, data_dir, "zone_splits")
        .select("locationid", "split_id")
        .dropna()
    )
    if not lake.table(SPLITS).latest():
        lake.replace(SPLITS, split_requests.limit(0))
    rebuild_golden_zones(lake, zones)
    _store_new_trips(lake, read_table(spark, data_dir, "trips"))

    splits = (
        lake.read(SPLITS)
        .union(split_requests)
        .groupBy("locationid")
        .agg(F.max("split_id").alias("split_id"))
    )
    lake.replace(SPLITS, splits, Load(content_fingerprint(splits)))
    rebuild_golden_zones(lake, zones)

    endpoints = lake.read(STEWARDED_TRIPS).selectExpr(
        "stack(2, golden_pu, true, golden_do, false) AS (locationid, is_pickup)"
    )
    usage = endpoints.groupBy("locationid").agg(
        expr("count_if(is_pickup) AS pickups"),
        expr("count_if(NOT is_pickup) AS dropoffs"),
    )
    golden = (
        lake.read(GOLDEN_ZONES)
        .join(usage, "locationid", "left")
        .fillna(0, ["pickups", "dropoffs"])
    )
    return golden.select(
        "locationid",
        "previous_id",
        "split_id",
        *ZONE_TEXT_COLUMNS,
        "source_count",
        "pickups",
        "dropoffs"
    )
