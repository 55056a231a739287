"""Source profiling and validation of the data dictionary against the trips table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, lit, lower, trim

from stewardry.functions.text import has_text
from stewardry.operators.discovery import reference_overlap
from stewardry.operators.profiling import column_profile, null_counts
from stewardry.sources.lake import Lake
from stewardry.sources.tables import (
    read_with_inferred_schema,
    read_table,
    with_missing_as_null,
)


def dictionary_entries(dictionary: DataFrame) -> DataFrame:
    """Aggregate the hand-written dictionary to one row per trimmed, lowercased column name.

    entries is the row count. has_owner and has_steward are true if any entry names one, and is_low is true if every
    entry has low sensitivity.
    """
    return dictionary.groupBy(lower(trim("column_name")).alias("column_name")).agg(
        count("*").alias("entries"),
        bool_or(has_text(col("business_owner"))).alias("has_owner"),
        bool_or(has_text(col("data_steward"))).alias("has_steward"),
        expr("bool_and(lower(trim(sensitivity_level)) <=> 'low') AS is_low"),
    )


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and the row, non-null and exact distinct counts of each trips and zone lookup column."""
    trip_profile = column_profile(read_with_inferred_schema(spark, data_dir, "trips"))
    zone_profile = column_profile(
        with_missing_as_null(read_with_inferred_schema(spark, data_dir, "zone_lookup"))
    )
    return trip_profile.selectExpr("'trips' AS table_name", "*").union(
        zone_profile.selectExpr("'zone_lookup'", "*")
    )


def dictionary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report documented and undocumented trip columns, their null counts, and stale dictionary entries."""
    column_stats = null_counts(
        read_with_inferred_schema(spark, data_dir, "trips")
    ).withColumn("column_name", lower("column_name"))
    entries = dictionary_entries(read_table(spark, data_dir, "data_dictionary"))
    return column_stats.join(entries, "column_name", "full").selectExpr(
        "column_name",
        "IF(entries IS NULL, 'undocumented', IF(null_count IS NULL, 'stale', 'documented')) AS status",
        "coalesce(entries, 0) AS entries",
        "has_owner <=> true AS has_owner",
        "has_steward <=> true AS has_steward",
        "null_count",
    )


def trip_reference_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer from value overlap which master table or code list each integer trip column references.

    Returns one row per column and key set (the zone IDs or a code set) with a value in common. best_fit flags the
    key set with the highest row_coverage * key_usage for each column. This is only a suggestion for the dictionary:
    a passenger count can look like a code.
    """
    trips = read_table(spark, data_dir, "trips").drop("row_no")
    zone_ids = read_table(spark, data_dir, "zone_lookup").selectExpr(
        "'zone_lookup' AS key_set", "locationid AS key"
    )
    codes = read_table(spark, data_dir, "code_lists").selectExpr(
        "'code_lists/' || code_set", "code"
    )
    integer_columns = [
        name for name, dtype in trips.dtypes if dtype in ("int", "bigint")
    ]
    fit_score = col("row_coverage") * col("key_usage")
    overlap = reference_overlap(trips, integer_columns, zone_ids.union(codes))
    return overlap.withColumn(
        "best_fit",
        fit_score == F.max(fit_score).over(Window.partitionBy("column_name")),
    )


def trips_restricted_export(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Export trips for broad sharing, nulling each column unless all its dictionary entries have low sensitivity.

    row_no is always released. Masked columns are never read. The export is plain Parquet and overwrites the previous
    one, because a versioned table would retain values released under an earlier dictionary.
    """
    lake = Lake(spark, lake_root)
    trips = read_table(spark, data_dir, "trips")
    entries = dictionary_entries(read_table(spark, data_dir, "data_dictionary"))
    low_sensitivity_columns = entries.filter(
        col("is_low") & col("column_name").isin(trips.columns)
    ).select("column_name")
    allowed_columns = {
        "row_no",
        *(name for (name,) in low_sensitivity_columns.collect()),
    }

    masked_trips = trips.withColumns(
        {
            name: lit(None).cast(dtype)
            for name, dtype in trips.dtypes
            if name not in allowed_columns
        }
    )
    path = lake.path("exports/trips_restricted")
    masked_trips.write.parquet(path, mode="overwrite")
    lake.report(
        "trips_restricted_columns",
        released=sorted(allowed_columns),
        withheld=sorted({*trips.columns} - allowed_columns),
    )
    return spark.read.schema(trips.schema).parquet(path)
