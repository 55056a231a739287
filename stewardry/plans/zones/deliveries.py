"""Ingest delivered zone CSV files, which may contain malformed lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
    substring,
    when,
    xxhash64,
)

from stewardry.functions.text import match_key, null_if_missing
from stewardry.operators.joins import lookup, materialize_for_join
from stewardry.session import run_concurrently
from stewardry.sources.csv_files import read_lines
from stewardry.sources.lake import Lake
from stewardry.sources.tables import ZONE_TEXT_COLUMNS, read_table, read_zones

BRONZE_ZONES = "bronze/taxi_zones"
REJECTED_LINES = "quarantine/zone_lines"

# A field is either unquoted or fully quoted with inner quotes doubled. Spark's CSV reader would silently repair
# errors such as a stray quote. Possessive quantifiers reject a malformed line in one pass, without backtracking.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_RECORD_PATTERN = (
    rf'\A("?)([0-9]++)\1,{_FIELD_PATTERN},{_FIELD_PATTERN},{_FIELD_PATTERN}\z'
)


def parse_zone_lines(lines: DataFrame) -> DataFrame:
    """Parse each line after the header into the four zone columns. A line is valid if its locationid is not null."""
    locationid = regexp_extract("line_text", _RECORD_PATTERN, 2).try_cast("bigint")
    raw_fields = when(
        col("locationid").isNotNull(),
        regexp_extract_all("line_text", lit(f",{_FIELD_PATTERN}"), 1),
    )
    records = (
        lines.filter("line_no != 1")
        .withColumn("locationid", locationid)
        .withColumn("_written", raw_fields)
    )
    fields = {
        name: null_if_missing(_unquote(get("_written", i)))
        for i, name in enumerate(ZONE_TEXT_COLUMNS)
    }
    return records.withColumns(fields).drop("_written")


def _unquote(field: Column) -> Column:
    inner_text = substring(field, 2, length(field) - 2)
    return when(
        field.startswith('"'), replace(inner_text, lit('""'), lit('"'))
    ).otherwise(field)


def with_delivery_hash(lines: DataFrame) -> DataFrame:
    """Add a ``delivery`` column containing a hash of the source file's name and full content."""
    content_hash = F.sum(xxhash64("line_no", "line_text").cast("decimal(20,0)"))
    file_hashes = lines.groupBy("file_name").agg(
        xxhash64("file_name", content_hash).alias("delivery")
    )
    return lookup(lines, materialize_for_join(file_hashes), ["file_name"], "inner")


def _append_new_files(lake: Lake, table_name: str, df: DataFrame) -> DataFrame:
    """Append rows from deliveries not yet in the table, and return all stored rows that have a delivery hash."""
    table = lake.table(table_name)
    if table.latest():
        df = lookup(
            df, table.read().select("delivery").distinct(), ["delivery"], "left_anti"
        )
    if not (table.latest() and df.isEmpty()):
        table.append(df)
    return table.read().dropna(subset="delivery")


def zones_bronze_ingest(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Load zone CSV lines into the bronze table, quarantine the malformed ones and return every stored line.

    Reads the files in ``csv_folder`` if given, otherwise the zone_csv_lines table. The load is idempotent: each target
    table skips files it has already ingested, so redelivering a file or retrying a failed run creates no duplicates.
    A file with the same name but different content counts as a new delivery.
    """
    lake = Lake(spark, lake_root)
    lines = (
        read_lines(spark, csv_folder)
        if csv_folder
        else read_table(spark, data_dir, "zone_csv_lines")
    )
    parsed = parse_zone_lines(with_delivery_hash(lines))
    if csv_folder:
        parsed = parsed.withColumn("line_id", xxhash64("delivery", "line_no"))
    valid = parsed.filter("locationid IS NOT NULL").select(
        "locationid", *ZONE_TEXT_COLUMNS, "line_id", "file_name", "delivery"
    )
    malformed = parsed.filter("locationid IS NULL").select(
        "line_id", "file_name", "line_no", "line_text", "delivery"
    )
    accepted, rejected = run_concurrently(
        spark,
        lambda: _append_new_files(lake, BRONZE_ZONES, valid),
        lambda: _append_new_files(lake, REJECTED_LINES, malformed),
    )
    return accepted.unionByName(rejected, allowMissingColumns=True).selectExpr(
        "line_id",
        "file_name",
        "locationid IS NOT NULL AS accepted",
        "locationid",
        *ZONE_TEXT_COLUMNS,
    )


def zone_delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how each delivered file would change the zone list, so a steward can block a bad delivery.

    Each line is counted in exactly one category: rejected, new_id or, compared with the existing record for its id,
    unchanged, respelled (equal after normalisation) or changed.
    """
    text_fields = struct(
        struct(*ZONE_TEXT_COLUMNS).alias("written"),
        match_key(*ZONE_TEXT_COLUMNS).alias("normalized"),
    )
    incoming = parse_zone_lines(
        read_table(spark, data_dir, "zone_csv_lines")
    ).withColumn("sent", text_fields)
    existing = read_zones(spark, data_dir).select(
        "locationid", text_fields.alias("known")
    )
    change_conditions = {
        "rejected": col("locationid").isNull(),
        "new_id": col("known").isNull(),
        "unchanged": col("sent.written") == col("known.written"),
        "respelled": col("sent.normalized") == col("known.normalized"),
        "changed": lit(True),
    }
    change_type = coalesce(
        *(when(condition, name) for name, condition in change_conditions.items())
    )
    lines = lookup(incoming, existing, ["locationid"]).withColumn("effect", change_type)
    counts = (count_if(col("effect") == name).alias(name) for name in change_conditions)
    return lines.groupBy("file_name").agg(count("*").alias("lines"), *counts)
