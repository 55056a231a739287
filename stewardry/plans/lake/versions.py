"""The versioned trip table: creation, schema evolution, corrections, time travel and version diffs."""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise, product, starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_set,
    count,
    count_if,
    expr,
    format_string,
    lit,
    struct,
    timestamp_micros,
    when,
    xxhash64,
)

from stewardry.functions.numbers import money_total
from stewardry.functions.times import timestamp_ntz_literal
from stewardry.operators.changes import (
    apply_changes,
    classify_changes,
    difference,
    filter_new_keys,
    split_affected_rows,
)
from stewardry.operators.profiling import content_digest, content_fingerprint
from stewardry.plans.lake.layers import BRONZE_TRIPS, DELETED_TRIPS
from stewardry.plans.trips.corrections import (
    quarantine_corrections,
    get_latest_valid_corrections,
    with_verdict,
)
from stewardry.plans.zones.master import LoadMismatchError
from stewardry.session import run_concurrently
from stewardry.sources.lake import Lake
from stewardry.sources.scratch import materialize, materialize_measuring
from stewardry.sources.tables import read_table, table_path
from stewardry.sources.versioned import (
    FILE_COLUMN,
    WRITE_COLUMN,
    Commit,
    Load,
    VersionedTable,
)

_ACTIONS = {"insert": "inserted", "update": "updated", "delete": "deleted"}


def convert_to_bronze(
    spark: SparkSession, source_path: str, lake_root: str | None, table_name: str
) -> DataFrame:
    """Write Parquet data as version 0 of the new table ``bronze/<table_name>`` and return the stored rows.

    Raises ``TableExistsError`` if the table exists, and ``LoadMismatchError`` if schema, row count or checksum differ.
    """
    lake = Lake(spark, lake_root)
    source = spark.read.parquet(source_path)
    table = lake.table(f"bronze/{table_name}")
    commit, source_digest = run_concurrently(
        spark, lambda: table.create(source), content_digest(source).first
    )
    stored = table.read(commit.version)
    stored_digest = content_digest(stored).first()
    if (stored.dtypes, stored_digest) != (source.dtypes, source_digest):
        raise LoadMismatchError(
            f"{table.path} differs from its source: {stored_digest} against {source_digest}"
        )
    lake.report(
        f"bronze_{table_name}",
        version=commit.version,
        schema=stored.schema.simpleString(),
        rows=stored_digest.row_count,
        columns=len(stored.columns),
    )
    return stored.withColumn("version", lit(commit.version).cast("bigint"))


def open_bronze_trips(lake: Lake, data_dir: str) -> VersionedTable:
    """Return the bronze trip table, creating it from the source if it does not exist."""
    table = lake.table(BRONZE_TRIPS)
    if not table.latest():
        table.create(read_table(lake.spark, data_dir, "trips"))
    return table


def read_incremental_loads(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[str]
) -> Iterator[tuple[Load, DataFrame]]:
    """Split the trips by loaded_at at each cutoff, and yield a load and its batch for each period.

    A load's name combines its period and a digest of its row ids, so only a period with new trips becomes a new load.
    """
    trips = read_table(spark, data_dir, "trips")
    loaded_at = col("loaded_at")
    period = sum(
        (
            (loaded_at >= timestamp_ntz_literal(cutoff)).cast("int")
            for cutoff in cutoffs
        ),
        lit(0),
    )
    digest = format_string("%d trips %016x", count("*"), bit_xor(xxhash64("row_no")))
    digests = dict(
        trips.select("row_no", period.alias("period"))
        .groupBy("period")
        .agg(digest)
        .collect()
    )
    for index, (start, end) in enumerate(pairwise([None, *cutoffs, None])):
        batch = (
            trips.filter(loaded_at >= timestamp_ntz_literal(start)) if start else trips
        )
        batch = batch.filter(loaded_at < timestamp_ntz_literal(end)) if end else batch
        yield Load(
            f"landed {start or ''}..{end or ''}: {digests.get(index, 'no trips')}"
        ), batch


def merge_corrections(
    lake: Lake, corrections: DataFrame, keep_changes: bool = False
) -> Commit:
    """Merge corrections (one per trip) into bronze in a single commit that records the row count per action.

    Only files containing a corrected trip are rewritten, and only the id columns are scanned to find them. If all
    corrections are already applied, no version is added and the commit that applied them is returned. ``keep_changes``
    also stores the corrected trips separately, so the next build does not have to diff the old and new files.
    """
    table = lake.table(BRONZE_TRIPS)
    base = table.commit()
    stored = table.read_folders(base)
    has_correction_id = (
        "correction_id" in stored.columns and "correction_id" in corrections.columns
    )
    row_locations = stored.selectExpr(
        "row_no", FILE_COLUMN, *["correction_id AS applied"] * has_correction_id
    )
    changes = classify_changes(row_locations, corrections, "row_no", "is_delete")
    changes = (
        changes.filter("applied IS DISTINCT FROM correction_id").drop("applied")
        if has_correction_id
        else changes
    )
    counts = {
        metric: count_if(col("action") == action) for action, metric in _ACTIONS.items()
    }
    (changes, metrics), fingerprint = run_concurrently(
        lake.spark,
        lambda: materialize_measuring(
            changes, "changes", files=collect_set(FILE_COLUMN), **counts
        ),
        lambda: content_fingerprint(corrections),
    )
    files = metrics.pop("files")
    load = Load(f"corrections: {fingerprint}")
    if table.has(load) and not any(metrics.values()):
        return table.commit_of(load)
    if metrics["deleted"]:
        # Write tombstones before the merge so that no build can re-ingest a deleted trip as new.
        lake.table(DELETED_TRIPS).append(
            changes.filter("action = 'delete'").select("row_no")
        )
    trips = table.read_files(base, files)
    merge = partial(apply_changes, classified=changes.drop(FILE_COLUMN), key="row_no")
    if keep_changes:
        parts = split_affected_rows(trips, changes, "row_no")
        return table.edit(
            base,
            files,
            parts,
            partial(merge, all_concerned=True),
            "MERGE",
            load,
            **metrics,
        )
    return table.rewrite(base, files, merge(trips), "MERGE", load, **metrics)


def apply_corrections(lake: Lake, data_dir: str, keep_changes: bool = False) -> Commit:
    """Merge the latest valid corrections in ``data_dir`` into the bronze trips and quarantine the invalid ones."""
    validated = with_verdict(read_table(lake.spark, data_dir, "trip_corrections"))
    *_, latest_corrections = run_concurrently(
        lake.spark,
        lambda: open_bronze_trips(lake, data_dir),
        lambda: quarantine_corrections(validated, lake),
        lambda: materialize(get_latest_valid_corrections(validated), "corrections"),
    )
    commit = merge_corrections(lake, latest_corrections, keep_changes)
    lake.report("trip_corrections_merge", version=commit.version, **commit.details)
    return commit


def compare_versions(table: VersionedTable, before: int, after: int) -> DataFrame:
    """Diff two versions on their common columns and return the changed trips with their old and new fares.

    Files shared by both versions are skipped.
    """
    changes = difference(
        table.read_unshared(before, after),
        table.read_unshared(after, before),
        ["row_no"],
    )
    fares = ["before.fare_amount AS fare_before", "after.fare_amount AS fare_after"]
    return changes.selectExpr("row_no", "change_type", "changed_columns", *fares)


def append_delivery(
    table: VersionedTable, delivery: DataFrame, merge_schema: bool = False
) -> DataFrame:
    """Append a delivery, matching columns by name, and return the whole table with its new version.

    A schema mismatch raises ``SchemaMismatchError`` and leaves the table unchanged, unless ``merge_schema`` is set.
    """
    commit = table.append(delivery, merge_schema)
    return table.read(commit.version).select("*", _version_column(commit))


def restore_and_audit(table: VersionedTable, version: int) -> DataFrame:
    """Restore a version of a trip table as a new commit, and summarise every version from that one onwards.

    missing_rows counts the rows of the restored version that are missing or modified in each version.
    """
    current = table.restore(version)

    def audit_version(commit: Commit) -> DataFrame:
        missing = compare_versions(table, version, commit.version).filter(
            "change_type != 'insert'"
        )
        stored = table.read(commit.version).selectExpr("fare_amount", "true AS stored")
        return stored.union(missing.selectExpr("NULL", "false")).agg(
            _version_column(commit),
            expr("count_if(stored) AS row_count"),
            money_total("fare_amount").alias("fare_total"),
            expr("count_if(NOT stored) AS missing_rows"),
            lit(commit == current).alias("is_current"),
        )

    return reduce(
        DataFrame.union,
        (audit_version(table.commit(v)) for v in range(version, current.version + 1)),
    )


def flag_first_rows(table: VersionedTable, flagged: int) -> None:
    """Overwrite a table twice: to add a processed flag, then to set it for the first ``flagged`` rows.

    Rows are ordered by row_no or, if the table has no such column, by their original file path and row index.
    """
    base = table.commit()
    add_column_load = Load("add processed")
    if base.details.get("load") == list(add_column_load):
        base = table.commit(base.version - 1)
    sort_key = (
        "row_no"
        if "row_no" in base.schema.names
        else "_metadata.file_path, _metadata.row_index"
    )
    df = table.read_folders(base, also=[f"struct({sort_key}) AS _place"]).drop(
        FILE_COLUMN, WRITE_COLUMN
    )

    def overwrite_with_flag(flag: Column, load: Load) -> None:
        table.overwrite(
            df.withColumn("processed", flag).drop("_place"),
            merge_schema=load == add_column_load,
            load=load,
        )

    _, (last_key,) = run_concurrently(
        table.spark,
        lambda: overwrite_with_flag(lit(False), add_column_load),
        df.select("_place").orderBy("_place").limit(flagged).agg(F.max("_place")).first,
    )
    is_processed = (
        lit(False)
        if last_key is None
        else col("_place") <= struct(*map(lit, last_key)).cast(df.dtypes[-1][1])
    )
    overwrite_with_flag(is_processed, Load(f"process first {flagged}"))


def _version_column(commit: Commit) -> Column:
    return lit(commit.version).cast("bigint").alias("version")


def trips_bronze_convert(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    source_path: str | None = None,
    table_name: str = BRONZE_TRIPS.removeprefix("bronze/"),
) -> DataFrame:
    """Convert the raw trips into a new versioned bronze table and verify it against the source.

    ``source_path`` points to Parquet data with any schema to convert instead of the trips in ``data_dir``.
    """
    return convert_to_bronze(
        spark, source_path or table_path(data_dir, "trips"), lake_root, table_name
    )


def trips_version_evolution(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    flagged: int = 10,
    table_name: str | None = None,
) -> DataFrame:
    """Overwrite the bronze trips twice, adding a processed flag and then setting it for the first ``flagged`` rows.

    ``table_name`` selects another bronze trip table, such as one converted or loaded from raw files. Returns one
    summary row per version, newest first, reading each version with its own schema.
    """
    lake = Lake(spark, lake_root)
    table = (
        lake.table(f"bronze/{table_name}")
        if table_name
        else open_bronze_trips(lake, data_dir)
    )
    flag_first_rows(table, flagged)

    def summarize_version(commit: Commit) -> DataFrame:
        df = table.read(commit.version)
        flag = (
            col("processed") if "processed" in df.columns else lit(None).cast("boolean")
        )
        row_no = col("row_no") if "row_no" in df.columns else lit(None).cast("bigint")
        return df.agg(
            _version_column(commit),
            timestamp_micros(lit(commit.committed_micros)).alias("committed_at"),
            lit(commit.operation).alias("operation"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
            when(lit("processed" in df.columns), count_if(flag)).alias(
                "processed_count"
            ),
            F.max(when(flag, row_no)).alias("last_processed_row"),
            money_total("fare_amount").alias("fare_total"),
        )

    commits = list(table.commits())
    lake.report(
        "bronze_trips_history",
        newest_first=[(c.version, c.committed_at, c.operation) for c in commits],
    )
    return reduce(DataFrame.union, map(summarize_version, commits))


def trips_time_travel(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    cutoffs: Sequence[str] = ("2025-07-01", "2025-08-01"),
) -> DataFrame:
    """Append the trips in one commit per load period, then summarise each snapshot, read by version and by timestamp.

    Reruns are idempotent: they append only the trips missing from the table.
    """
    table = Lake(spark, lake_root).table("bronze/trip_loads")
    existing = table.read() if table.latest() else None
    for load, trips in read_incremental_loads(spark, data_dir, cutoffs):
        if not table.has(load):
            table.append(
                (
                    trips
                    if existing is None
                    else filter_new_keys(trips, existing, "row_no")
                ),
                load=load,
            )

    def summarize_version(commit: Commit, read_by: str) -> DataFrame:
        df = (
            table.read(commit.version)
            if read_by == "version"
            else table.read(as_of=commit.committed_at)
        )
        return df.agg(
            lit(read_by).alias("read_by"),
            _version_column(commit),
            count("*").alias("trip_count"),
            money_total("fare_amount").alias("fare_total"),
            F.max("loaded_at").alias("last_loaded_at"),
        )

    return reduce(
        DataFrame.union,
        starmap(summarize_version, product(table.commits(), ("version", "timestamp"))),
    )


def trips_corrections_merge(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Upsert or delete bronze trips from their latest valid corrections in one commit; quarantine invalid ones."""
    lake = Lake(spark, lake_root)
    apply_corrections(lake, data_dir)
    return lake.read(BRONZE_TRIPS)


def trips_version_diff(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    between: Sequence[int] | None = None,
) -> DataFrame:
    """Return the trips that were inserted, deleted or changed in value between two versions of the bronze table.

    ``between`` specifies two existing versions. If omitted, the corrections are merged as a new version, which is
    compared with the previous one.
    """
    lake = Lake(spark, lake_root)
    if between is None:
        corrections = get_latest_valid_corrections(
            with_verdict(read_table(spark, data_dir, "trip_corrections"))
        )
        open_bronze_trips(lake, data_dir)
        merge_commit = merge_corrections(lake, corrections.drop("correction_id"))
        between = merge_commit.version - 1, merge_commit.version
    return compare_versions(lake.table(BRONZE_TRIPS), *between)
