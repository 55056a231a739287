"""CSV exports that round-trip losslessly, and a reader for raw text files with line numbers."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, xxhash64
from pyspark.sql.types import StructType

from stewardry.sources.scratch import materialize
from stewardry.sources.tables import COLUMNS, with_missing_as_null

# Maps column names to the header names used in source and exported zone CSV files.
ZONE_HEADER = {
    "locationid": "LocationID",
    "borough": "Borough",
    "zone_name": "Zone",
    "service_zone": "service_zone",
}

# RFC 4180 quoting. Spark's defaults would escape with a backslash and trim the fields.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the export at ``path``: one file per partition, each with a header, nulls as empty fields."""
    df.write.options(**_CSV_OPTIONS).csv(path, mode="overwrite", lineSep="\n")


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, **options: str | bool
) -> DataFrame:
    """Read CSV with an explicit schema, failing on a mismatched header or a malformed record."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS, **options)
    return reader.csv(path, enforceSchema=False, mode="FAILFAST")


def export_csv(
    df: DataFrame, path: str, header: dict[str, str] | None = None
) -> DataFrame:
    """Write ``df``, with columns renamed by ``header``, and return it as read back from the files."""
    renamed = df.withColumnsRenamed(header or {})
    write_csv(renamed, path)
    # With a null marker that matches no field, only unquoted empty fields are null and quoted ones stay ''.
    stored = read_csv(
        df.sparkSession,
        path,
        renamed.schema,
        multiLine=True,
        lineSep="\n",
        nullValue=uuid4().hex,
    )
    return stored.toDF(*df.columns)


def read_zone_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read a zone list from a CSV file or directory, with missing text as null.

    Set ``multiline`` if quoted fields may contain line breaks. Each file is then read by a single task.
    """
    schema = ", ".join(
        f"{ZONE_HEADER[column]} {data_type}"
        for column, data_type in COLUMNS["zone_lookup"].items()
    )
    return with_missing_as_null(
        read_csv(spark, path, schema, multiLine=multiline).toDF(*ZONE_HEADER)
    )


def read_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read every line of the files in a directory as line_id, file_name, line_no (1-based) and line_text.

    A large file is split across many tasks. Each task numbers the lines in its own block, and the cumulative line
    count of the preceding blocks converts those positions to line numbers within the file.
    """
    block_keys = ["file_name", "block_start"]
    lines = materialize(
        spark.read.text(directory).select(
            col("_metadata.file_name"),
            col("_metadata.file_block_start").alias("block_start"),
            monotonically_increasing_id().alias("position"),
            col("value").alias("line_text"),
        ),
        "lines",
    )
    lines_before = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block_start")
    ) - col("lines")
    block_offsets = (
        lines.groupBy(*block_keys)
        .agg(count("*").alias("lines"), F.min("position").alias("first_position"))
        .select(*block_keys, (lines_before + 1 - col("first_position")).alias("shift"))
    )
    line_no = (col("position") + col("shift")).cast("int")
    return lines.join(block_offsets, block_keys).select(
        xxhash64("file_name", line_no).alias("line_id"),
        "file_name",
        line_no.alias("line_no"),
        "line_text",
    )
