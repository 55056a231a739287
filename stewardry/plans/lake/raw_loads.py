"""Incremental ingestion of raw file deliveries into a bronze table."""

from pathlib import PurePosixPath

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from stewardry.plans.zones.master import LoadMismatchError
from stewardry.sources.lake import Lake
from stewardry.sources.raw_trips import fingerprint_delivery, read_with_row_numbers
from stewardry.sources.tables import SchemaMismatchError
from stewardry.sources.versioned import Load, VersionedTable


def load_raw_delivery(
    spark: SparkSession,
    source_path: str,
    lake_root: str,
    table_name: str,
    delivery_name: str | None = None,
) -> VersionedTable:
    """Append Parquet files to ``bronze/<table_name>`` in one commit, creating the table if needed.

    All source columns are kept, with lowercased names; columns missing from a delivery are null for its rows. Each row
    gets a row_no continuing the table's sequence, loaded_at, ``delivery_name`` (the file stem by default) and the
    version that added it. A delivery already loaded with the same name and content is skipped. Raises
    ``LoadMismatchError`` if the row count or columns read back differ from the source.
    """
    lake = Lake(spark, lake_root)
    delivery_name = delivery_name or PurePosixPath(source_path).stem
    table = lake.table(f"bronze/{table_name}")
    load = Load(f"{delivery_name}: {fingerprint_delivery(spark, source_path)}")
    if table.has(load):
        return table

    current = table.latest()
    (max_row_no,) = table.read().agg(F.max("row_no")).first() if current else (None,)
    source = read_with_row_numbers(spark, source_path, (max_row_no or 0) + 1)
    lineage_columns = {
        "delivery": lit(delivery_name),
        "version": lit(current.version + 1 if current else 0).cast("bigint"),
    }
    if conflicts := lineage_columns.keys() & set(source.columns):
        raise SchemaMismatchError(
            f"{source_path} has the columns {sorted(conflicts)}, which the load itself adds"
        )
    commit = table.append(
        source.withColumns(lineage_columns), merge_schema=True, load=load
    )

    stored = table.read_load(load)
    source_count = spark.read.parquet(source_path).count()
    if stored.count() != source_count or not set(source.dtypes) <= set(stored.dtypes):
        raise LoadMismatchError(
            f"version {commit.version} of {table.path} differs from {source_path}"
        )
    lake.report(
        f"bronze_{table_name}",
        version=commit.version,
        delivery=delivery_name,
        rows=source_count,
        columns=source.columns,
    )
    return table
