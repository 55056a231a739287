"""Audit of the object store listing against the expected lake layout."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, regexp_extract, when

from stewardry.functions.numbers import sum_counts
from stewardry.plans.lake.layers import LAKE_TABLES
from stewardry.sources.tables import read_table, create_small_dataframe


def lake_layout_audit(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = LAKE_TABLES,
    small_below: int = 1 << 20,
) -> DataFrame:
    """Return the layout status, object count, total bytes and small object count per table folder.

    The folder is an object key's prefix, up to two levels deep. status is 'ok', 'empty' (only folder markers),
    'missing' (no objects or markers) or 'unexpected'. Objects under ``small_below`` bytes count as small.
    """
    objects = read_table(spark, data_dir, "lake_objects").select(
        regexp_extract("object_key", r"\A([^/]*(?:/[^/]*)?)/", 1).alias("folder"),
        (~col("object_key").endswith("/")).alias("is_data"),
        "size_bytes",
        "last_modified",
    )
    expected_folders = create_small_dataframe(
        spark, [(name,) for name in tables], "folder string"
    )
    is_data = col("is_data")
    status = (
        when(~col("folder").isin(list(tables)), "unexpected")
        .when(bool_or(is_data), "ok")
        .when(count(is_data) > 0, "empty")
        .otherwise("missing")
    )
    return (
        objects.unionByName(expected_folders, allowMissingColumns=True)
        .groupBy("folder")
        .agg(
            status.alias("status"),
            count_if(is_data).alias("object_count"),
            sum_counts(when(is_data, col("size_bytes"))).alias("total_bytes"),
            count_if(is_data & (col("size_bytes") < small_below)).alias(
                "small_objects"
            ),
            F.max(when(is_data, col("last_modified"))).alias("last_modified"),
        )
    )
