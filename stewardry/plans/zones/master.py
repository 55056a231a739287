"""The exact-match zone master: the first record for each (zone_name, borough), compared without normalisation."""

from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import asc_nulls_last, count, lit

from stewardry.functions.numbers import sum_counts
from stewardry.operators.dedup import keep_first, with_duplicate_group_stats
from stewardry.operators.profiling import row_counts, value_counts, with_completeness
from stewardry.session import run_concurrently
from stewardry.sources.csv_files import ZONE_HEADER, export_csv
from stewardry.sources.databases import CatalogDatabase, Database
from stewardry.sources.lake import Lake
from stewardry.sources.scratch import materialize
from stewardry.sources.tables import read_zones

EXACT_KEY = ("zone_name", "borough")
PREVIEW_ROWS = 5


class LoadMismatchError(RuntimeError):
    """The row counts read back from the target differ from the row counts written."""


def deduplicate_zones(zones: DataFrame) -> DataFrame:
    """Keep the record with the smallest id for each (zone_name, borough), and add group_size."""
    return keep_first(zones, EXACT_KEY, "locationid", count_as="group_size")


def export_master(master: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite the master CSV export, report the original and deduplicated counts, and return it as read back."""
    observation = Observation()
    observed = master.observe(
        observation,
        sum_counts("group_size").alias("original"),
        count("*").alias("cleaned"),
    )
    sorted_master = observed.drop("group_size").sortWithinPartitions("locationid")
    exported = export_csv(sorted_master, lake.path("exports/zone_master"), ZONE_HEADER)
    lake.report("zone_master_export", **observation.get)
    return exported


def master_tables(master: DataFrame) -> dict[str, DataFrame]:
    """Return the three tables for downstream systems, keyed by table name."""
    return {
        "boroughs": master.selectExpr("borough AS borough_name").dropna().distinct(),
        "service_zones": master.selectExpr("service_zone AS service_zone_name")
        .dropna()
        .distinct(),
        "zones": master.selectExpr(
            "locationid AS location_id", "zone_name", "borough", "service_zone"
        ),
    }


def publish_master(
    master: DataFrame, database: Database, lake: Lake
) -> dict[str, DataFrame]:
    """Overwrite the master tables in a prepared database, reconcile row counts, and return the published tables."""
    source_tables = master_tables(master)
    run_concurrently(
        lake.spark,
        *(partial(database.replace, name, df) for name, df in source_tables.items()),
    )
    target_tables = {name: database.read(name) for name in source_tables}

    source_counts, target_counts, preview = run_concurrently(
        lake.spark,
        lambda: dict(row_counts(source_tables).collect()),
        lambda: dict(row_counts(target_tables).collect()),
        lambda: target_tables["zones"].orderBy("location_id").take(PREVIEW_ROWS),
    )
    if target_counts != source_counts:
        raise LoadMismatchError(
            f"the published tables hold {target_counts} rows, but {source_counts} were sent"
        )
    lake.report(
        "master_tables", **target_counts, preview=[row.asDict() for row in preview]
    )
    return target_tables


def zone_dedup_export(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Remove exact duplicates, export the master as CSV, and return the export as read back."""
    return export_master(
        deduplicate_zones(read_zones(spark, data_dir)), Lake(spark, lake_root)
    )


def zone_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every zone record that has an exact duplicate, sorted by name, with group_size and a kept flag."""
    zones = read_zones(spark, data_dir)
    duplicates = with_duplicate_group_stats(zones, EXACT_KEY, "locationid", at_least=2)
    report = duplicates.selectExpr(
        *zones.columns, "group_size", "locationid = first_id AS kept"
    )
    # Including the id in the sort key lets Spark split a heavily duplicated name across partitions.
    return report.orderBy(asc_nulls_last("zone_name"), "locationid")


def master_tables_publish(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Publish the borough, service-zone and zone tables to schema mdm, and return the union of their stored rows.

    The default target is the session's catalog. Pass a ``JdbcDatabase`` to publish to an external database.
    """
    lake = Lake(spark, lake_root)
    database = database or CatalogDatabase(spark, lake.path("mdm"))
    database.prepare()
    target_tables = publish_master(
        materialize(deduplicate_zones(read_zones(spark, data_dir)), "master"),
        database,
        lake,
    )
    column_mapping = dict.fromkeys(
        ("borough_name", "service_zone_name", "zone_name"), "name"
    )
    tagged_tables = (
        df.withColumnsRenamed(column_mapping).withColumn("table_name", lit(table))
        for table, df in target_tables.items()
    )
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_tables
    )
    return combined.select(
        "table_name", "location_id", "name", "borough", "service_zone"
    )


def borough_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count zone records per raw borough value, largest first. Spelling variants are counted separately."""
    return value_counts(read_zones(spark, data_dir), "borough", "zone_count")


def zone_completeness_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each zone record by the percentage of its four fields that are populated, and list the missing ones."""
    zones = read_zones(spark, data_dir)
    scored = with_completeness(zones, zones.columns)
    return scored.select(
        "locationid", "filled_fields", "completeness", "missing_fields"
    )
