"""Incremental trip loads and corrections that produce the same result as a full recompute."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, to_date

from stewardry.functions.numbers import money_total
from stewardry.operators.quality import QualityRule, filter_valid_rows
from stewardry.plans.lake.layers import (
    GOLD_DAILY_METRICS,
    GOLD_ZONE_ANALYTICS,
    get_source_version,
    lake_full_build,
)
from stewardry.plans.lake.versions import apply_corrections, read_incremental_loads
from stewardry.plans.trips.quality import TRIP_CONTENT_COLUMNS, read_trip_rules
from stewardry.sources.daily import DailyTable, Extent
from stewardry.sources.lake import Lake
from stewardry.sources.tables import PICKUP, read_table
from stewardry.sources.versioned import Load

DAILY_TOTALS = "gold/daily_totals"


def append_new_trips(
    silver_table: DailyTable, trips: DataFrame, rules: list[QualityRule], load: Load
) -> DataFrame:
    """Append and return a load's valid trips, deduplicated within the load and against all previous loads."""
    return silver_table.append_new(
        filter_valid_rows(trips, rules),
        TRIP_CONTENT_COLUMNS,
        Extent.of(trips, PICKUP),
        load,
        order="row_no",
    )


def load_daily_totals(
    lake: Lake, trips: DataFrame, rules: list[QualityRule], load: Load
) -> None:
    """Add a load's new valid trips to the stored daily totals.

    Only days with new trips are written. Both tables track their committed loads, so retries are idempotent, even
    after a failure between the two commits.
    """
    totals_table = lake.keyed_table(DAILY_TOTALS, ["pickup_date"])
    new_trips = append_new_trips(
        DailyTable(lake, "silver/trips_counted", PICKUP), trips, rules, load
    )
    daily_increments = new_trips.groupBy(to_date(PICKUP).alias("pickup_date")).agg(
        count("*").alias("trip_count"), money_total("fare_amount").alias("fare_total")
    )
    totals_table.accumulate(
        daily_increments, {"trip_count": F.sum, "fare_total": money_total}, load
    )


def daily_metrics_restatement(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    cutoffs: Sequence[str] = ("2025-08-01",),
) -> DataFrame:
    """Load trips into the daily totals in batches by load time, and report how the latest load changed each day.

    status is 'new', 'restated' (late-arriving trips were added to an existing day) or 'unchanged'.
    """
    lake = Lake(spark, lake_root)
    loads = read_incremental_loads(spark, data_dir, cutoffs)
    rules = read_trip_rules(read_table(spark, data_dir, "trips"), data_dir)
    totals_table = lake.table(DAILY_TOTALS)
    for load, trips in loads:
        if not totals_table.has(load):
            load_daily_totals(lake, trips, rules, load)
    latest_version = totals_table.commit().version
    previous_totals = (
        totals_table.read(latest_version - 1)
        if latest_version
        else totals_table.read().limit(0)
    )
    previous_totals = previous_totals.toDF(
        "pickup_date", "previous_count", "previous_fare_total"
    )
    return (
        totals_table.read(latest_version)
        .join(previous_totals, "pickup_date", "left")
        .selectExpr(
            "pickup_date",
            "trip_count",
            "fare_total",
            "coalesce(previous_count, 0) AS previous_count",
            "coalesce(previous_fare_total, 0) AS previous_fare_total",
            "IF(previous_count IS NULL, 'new', IF(trip_count > previous_count, 'restated', 'unchanged')) AS status",
        )
    )


def lake_corrections_refresh(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Propagate trip corrections from bronze to all downstream tables, and report how the gold metrics changed.

    The lake is built or refreshed first. Returns each daily and zone gold row with its trip count and fare total
    before and after the corrections. An added or removed day has 0 on the missing side. Reruns return the same rows.
    """
    lake = Lake(spark, lake_root)
    lake_full_build(spark, data_dir, lake.root)
    merge_version = apply_corrections(lake, data_dir, keep_changes=True).version
    lake_full_build(spark, data_dir, lake.root)

    def compare_metrics(table_name: str, join_key: str, count_col: str) -> DataFrame:
        table = lake.table(table_name)
        pre_merge_versions = (
            commit.version
            for commit in table.commits()
            if (get_source_version(commit) or 0) < merge_version
        )
        previous_metrics = table.read(next(pre_merge_versions, 0)).selectExpr(
            join_key, f"{count_col} AS counted", "fare_total AS totalled"
        )
        return previous_metrics.join(table.read(), join_key, "full").selectExpr(
            f"'{table_name.removeprefix('gold/')}' AS table_name",
            join_key,
            "coalesce(counted, 0) AS previous_count",
            "coalesce(totalled, 0) AS previous_fare_total",
            f"coalesce({count_col}, 0) AS trip_count",
            "coalesce(fare_total, 0) AS fare_total",
        )

    daily_comparison = compare_metrics(GOLD_DAILY_METRICS, "pickup_date", "trip_count")
    zone_comparison = compare_metrics(GOLD_ZONE_ANALYTICS, "locationid", "pickups")
    return daily_comparison.unionByName(
        zone_comparison, allowMissingColumns=True
    ).select(*daily_comparison.columns[:2], *zone_comparison.columns[1:])
