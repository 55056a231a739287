"""End-to-end master data pipeline, from the raw zone list and trips to the published tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from stewardry.functions.numbers import sum_counts
from stewardry.operators.profiling import null_counts, row_counts, value_counts
from stewardry.plans.trips.codes import count_code_usage
from stewardry.plans.zones.integrity import check_integrity
from stewardry.plans.zones.master import (
    deduplicate_zones,
    export_master,
    publish_master,
)
from stewardry.plans.zones.similar import find_similar_names
from stewardry.session import run_concurrently
from stewardry.sources.csv_files import read_zone_csv
from stewardry.sources.databases import CatalogDatabase, Database
from stewardry.sources.lake import Lake
from stewardry.sources.scratch import materialize_measuring
from stewardry.sources.tables import read_table, read_zones, create_small_dataframe


def zone_master_run(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    zone_csv: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Profile the inputs, deduplicate zones, find similar names, check referential integrity and publish the master.

    The zone list is read from ``zone_csv`` if given. Every step overwrites its own output, so an interrupted run can
    be completed by rerunning it. Returns one (metric, value) row per metric.
    """
    lake = Lake(spark, lake_root)
    database = database or CatalogDatabase(spark, lake.path("mdm"))
    database.prepare()
    zones = read_zone_csv(spark, zone_csv) if zone_csv else read_zones(spark, data_dir)
    trips = read_table(spark, data_dir, "trips")

    master, metric_values = materialize_measuring(
        deduplicate_zones(zones),
        "master",
        source_zones=sum_counts("group_size"),
        duplicate_zones=sum_counts(when(col("group_size") > 1, col("group_size"))),
    )
    profile = null_counts(trips).withColumn("table_name", lit("trips"))
    profile = profile.union(
        null_counts(zones).withColumn("table_name", lit("zone_lookup"))
    )
    fuzzy_pairs, published_tables, integrity, *_ = run_concurrently(
        spark,
        lambda: lake.replace("review/similar_zone_names", find_similar_names(master)),
        lambda: publish_master(master, database, lake),
        lambda: check_integrity(trips, master, lake).first(),
        lambda: export_master(master, lake),
        lambda: lake.replace("profile/columns", profile),
        lambda: lake.replace(
            "profile/boroughs", value_counts(zones, "borough", "zone_count")
        ),
        lambda: lake.replace("profile/codes", count_code_usage(trips)),
    )

    metric_values.update(
        used_ids=integrity.used_ids,
        orphan_ids=integrity.orphan_ids,
        unused_zones=integrity.unused_ids,
    )
    tables_to_count = {
        "source_trips": trips,
        "fuzzy_pairs": fuzzy_pairs,
        "master_zones": published_tables["zones"],
        "boroughs": published_tables["boroughs"],
        "service_zones": published_tables["service_zones"],
    }
    metrics = create_small_dataframe(
        spark, metric_values.items(), "metric string, value bigint"
    ).union(row_counts(tables_to_count))
    return lake.replace("reports/zone_master_run", metrics)
