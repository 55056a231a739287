"""Ingestion of raw trip files from meter vendors, with no row number, no load timestamp and mixed-case column names."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stewardry.operators.joins import lookup, materialize_for_join
from stewardry.operators.profiling import content_fingerprint
from stewardry.sources.files import HadoopFileSystem, join
from stewardry.sources.tables import (
    COLUMNS,
    SchemaMismatchError,
    check_schema,
    read_table,
    table_path,
)

_INGESTION_COLUMNS = ("row_no", "loaded_at")


def read_with_row_numbers(
    spark: SparkSession, path: str, first_row_no: int = 1
) -> DataFrame:
    """Read Parquet files with schema merging, lowercase the column names, and assign a new row_no and loaded_at.

    Rows are numbered by file path and then by position within the file. loaded_at is the file's
    modification time.
    """
    raw_df = spark.read.parquet(path, mergeSchema=True)
    source_columns = [
        f"`{name.lower()}`"
        for name in raw_df.columns
        if name.lower() not in _INGESTION_COLUMNS
    ]
    loaded_at = (
        col("_metadata.file_modification_time").cast("timestamp_ntz").alias("loaded_at")
    )
    position_columns = col("_metadata.file_path").alias("_file"), col(
        "_metadata.row_index"
    ).alias("_place")
    df = raw_df.select(*source_columns, loaded_at, *position_columns)
    # The unpartitioned window processes only one row per file.
    preceding_row_count = F.sum("count").over(Window.orderBy("_file")) - col("count")
    offsets_df = (
        df.groupBy("_file")
        .count()
        .select("_file", (first_row_no + preceding_row_count).alias("_first"))
    )
    joined_df = lookup(df, materialize_for_join(offsets_df), ["_file"], "inner")
    return joined_df.select(
        (col("_first") + col("_place")).alias("row_no"), *source_columns, "loaded_at"
    )


def read_raw_trips(spark: SparkSession, path: str, first_row_no: int = 1) -> DataFrame:
    """Read files with ``read_with_row_numbers`` and cast to the ``trips`` schema, keeping any extra columns last.

    A missing column or a value that cannot be cast to its declared type is an error.
    """
    df = read_with_row_numbers(spark, path, first_row_no)
    expected_types = COLUMNS["trips"]
    if missing_columns := expected_types.keys() - set(df.columns):
        raise SchemaMismatchError(f"{path} lacks the columns {sorted(missing_columns)}")
    typed_df = df.withColumns(
        {name: col(name).cast(dtype) for name, dtype in expected_types.items()}
    )
    return check_schema(typed_df, "trips", allow_further=True)


def fingerprint_delivery(spark: SparkSession, path: str) -> str:
    """Return a content fingerprint of Parquet files, used to detect duplicate deliveries."""
    return content_fingerprint(spark.read.parquet(path, mergeSchema=True))


def import_raw_trips(spark: SparkSession, path: str, data_dir: str) -> bool:
    """Append raw trip files to the trips table, continuing its row numbers. Return False if already imported.

    A marker file records the first row number before the write. An earlier import is considered complete only if
    the stored rows starting at that number match the delivery.
    """
    trips_path = table_path(data_dir, "trips")
    fs = HadoopFileSystem(spark, trips_path)
    marker_path = join(trips_path, "_imported", fingerprint_delivery(spark, path))
    max_row_no = 0
    if fs.count(trips_path):
        existing_df = read_table(spark, data_dir, "trips").drop("loaded_at")
        if fs.exists(marker_path):
            first_row_no = int(fs.read_text(marker_path))
            incoming_df = read_raw_trips(spark, path, first_row_no).select(
                *existing_df.columns
            )
            existing_range_df = existing_df.filter(
                col("row_no").between(
                    first_row_no, first_row_no + incoming_df.count() - 1
                )
            )
            if content_fingerprint(existing_range_df) == content_fingerprint(
                incoming_df
            ):
                return False
        max_row_no = existing_df.agg(F.max("row_no")).first()[0] or 0
    trips_df = read_raw_trips(spark, path, max_row_no + 1)
    fs.write_text(marker_path, str(max_row_no + 1))
    trips_df.write.parquet(trips_path, mode="append")
    return True
