"""Declared schemas and Parquet readers for the input tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stewardry.functions.text import null_if_missing
from stewardry.sources.files import fingerprint, join

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
ZONE_TEXT_COLUMNS = ("borough", "zone_name", "service_zone")

COLUMNS = {
    "trips": {
        "row_no": "bigint",
        "vendorid": "bigint",
        PICKUP: "timestamp_ntz",
        DROPOFF: "timestamp_ntz",
        "passenger_count": "int",
        "trip_distance": "double",
        "ratecodeid": "bigint",
        "store_and_fwd_flag": "string",
        "pulocationid": "bigint",
        "dolocationid": "bigint",
        "payment_type": "bigint",
        "fare_amount": "decimal(10,2)",
        "tip_amount": "decimal(10,2)",
        "total_amount": "decimal(10,2)",
        "loaded_at": "timestamp_ntz",
    },
    "trip_corrections": {
        "correction_id": "bigint",
        "row_no": "bigint",
        "op": "string",
        "issued_at": "timestamp_ntz",
        "vendorid": "bigint",
        PICKUP: "string",
        DROPOFF: "string",
        "pulocationid": "bigint",
        "dolocationid": "bigint",
        "fare_amount": "decimal(10,2)",
        "note": "string",
    },
    "zone_lookup": {
        "locationid": "bigint",
        "borough": "string",
        "zone_name": "string",
        "service_zone": "string",
    },
    "zone_updates": {
        "update_id": "bigint",
        "locationid": "bigint",
        "op": "string",
        "borough": "string",
        "zone_name": "string",
        "service_zone": "string",
        "merged_into": "bigint",
        "source_system": "string",
        "updated_at": "timestamp_ntz",
    },
    "zone_splits": {"split_id": "bigint", "locationid": "bigint", "reason": "string"},
    "zone_csv_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "int",
        "line_text": "string",
    },
    "match_reviews": {
        "review_id": "bigint",
        "locationid_a": "bigint",
        "locationid_b": "bigint",
        "is_match": "boolean",
        "reviewed_at": "timestamp_ntz",
    },
    "code_lists": {"code_set": "string", "code": "bigint", "label": "string"},
    "data_dictionary": {
        "column_name": "string",
        "description": "string",
        "business_owner": "string",
        "data_steward": "string",
        "sensitivity_level": "string",
        "retention_policy": "string",
    },
    "lake_objects": {
        "object_key": "string",
        "size_bytes": "bigint",
        "last_modified": "timestamp_ntz",
        "tags": "array<struct<tag_key:string,tag_value:string>>",
    },
    "glucose_readings": {
        "patientid": "bigint",
        "timeof": "timestamp_ntz",
        "glucosevaluemgdl": "int",
    },
    "demography": {"patientid": "bigint", "gender": "string"},
    "foodlog": {
        "patientid": "bigint",
        "timeof": "timestamp_ntz",
        "logged_food": "string",
        "calorie": "decimal(7,1)",
        "total_carb": "decimal(7,1)",
    },
}


class SchemaMismatchError(ValueError):
    """Raised when the data's columns or types do not match the declared schema."""


def get_schema_ddl(table_name: str) -> str:
    """Return the declared schema of an input table as a DDL string."""
    return ", ".join(
        f"{column} {dtype}" for column, dtype in COLUMNS[table_name].items()
    )


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table: a Parquet file or folder named ``<table_name>.parquet``."""
    return join(data_dir, f"{table_name}.parquet")


def fingerprint_source(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Return a fingerprint of an input table that changes whenever one of its files does."""
    return f"{table_name} {fingerprint(spark, table_path(data_dir, table_name))}"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(get_schema_ddl(table_name)).parquet(
        table_path(data_dir, table_name)
    )


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read an input table with the schema inferred from its files, for profiling or validation."""
    return spark.read.parquet(table_path(data_dir, table_name))


def check_schema(
    df: DataFrame, table_name: str, allow_further: bool = False
) -> DataFrame:
    """Return ``df`` with the declared columns first, or raise ``SchemaMismatchError`` listing every mismatch."""
    expected = COLUMNS[table_name]
    actual = {column.lower(): dtype for column, dtype in df.dtypes}
    mismatches = [
        f"{column}: expected {expected.get(column, 'no such column')}, found {actual.get(column, 'no such column')}"
        for column in (expected if allow_further else expected | actual)
        if expected.get(column) != actual.get(column)
    ]
    if mismatches:
        raise SchemaMismatchError(
            f"{table_name} does not fit its schema: " + "; ".join(mismatches)
        )
    return df.select(*(f"`{column}`" for column in expected | actual))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as settings or metrics. Uses Arrow to avoid Python tasks."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
        ),
        schema,
    )


def with_missing_as_null(zones_df: DataFrame) -> DataFrame:
    """Replace 'N/A' and '' with null in the three zone text columns."""
    return zones_df.withColumns(
        {column: null_if_missing(col(column)) for column in ZONE_TEXT_COLUMNS}
    )


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone lookup table, normalizing missing text values to null."""
    return with_missing_as_null(read_table(spark, data_dir, "zone_lookup"))
