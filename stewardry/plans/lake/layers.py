"""Medallion layers: bronze holds raw source data, silver holds cleaned data, and gold holds aggregates."""

from collections.abc import Callable, Collection
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    expr,
    to_date,
    try_divide,
    when,
)

from stewardry.functions.numbers import sum_counts, money_total
from stewardry.functions.text import is_in_sql
from stewardry.functions.times import to_date_string, minutes_between
from stewardry.operators.changes import filter_new_keys
from stewardry.operators.profiling import (
    content_digest,
    content_fingerprint,
    row_counts,
)
from stewardry.operators.quality import filter_invalid_rows
from stewardry.plans.trips.codes import CODE_MASTERS, publish_code_masters
from stewardry.plans.trips.quality import (
    QUARANTINED_TRIPS,
    ScreenedTrips,
    clean_trips,
    read_cleaned_trips,
    read_trip_rules,
    trip_rules,
)
from stewardry.plans.zones.deliveries import BRONZE_ZONES
from stewardry.plans.zones.golden import standardized_zones, with_match_key
from stewardry.plans.zones.integrity import explode_trip_endpoints
from stewardry.session import thread_safe_cache, run_concurrently
from stewardry.sources.daily import DailyTable
from stewardry.sources.lake import Lake
from stewardry.sources.tables import (
    COLUMNS,
    DROPOFF,
    PICKUP,
    check_schema,
    read_with_inferred_schema,
    read_table,
    read_zones,
    fingerprint_source,
    table_path,
    with_missing_as_null,
)
from stewardry.sources.versioned import FILE_COLUMN, Commit, Load

BRONZE_TRIPS = "bronze/yellow_tripdata"
SILVER_TRIPS = "silver/trips_cleaned"
SILVER_ZONES = "silver/zones_standardized"
GOLD_DAILY_METRICS = "gold/daily_metrics"
GOLD_ZONE_ANALYTICS = "gold/zone_analytics"
DUPLICATE_TRIPS = "quarantine/trip_copies"
DELETED_TRIPS = "audit/deleted_trips"

# A downstream table's load name identifies the zones and code lists used; its load sequence is the bronze version.
_BUILD_NAME_PREFIX = "bronze trips with"

LAKE_TABLES = (
    BRONZE_TRIPS,
    BRONZE_ZONES,
    SILVER_TRIPS,
    SILVER_ZONES,
    GOLD_DAILY_METRICS,
    GOLD_ZONE_ANALYTICS,
    *CODE_MASTERS.values(),
)

# Maps each cleaning outcome of a bronze trip to its target table.
_OUTCOME_TABLES = {
    "cleaned": SILVER_TRIPS,
    "quarantined": QUARANTINED_TRIPS,
    "duplicate": DUPLICATE_TRIPS,
}


class ReconciliationError(RuntimeError):
    """Raised when bronze row counts or fare totals do not match the downstream tables."""


def ingest_trips(lake: Lake, data_dir: str) -> Commit:
    """Append new source trips to bronze with all their columns, and return the table's current commit.

    Previously ingested trips are not reloaded, which preserves corrections and deletes.
    """
    table = lake.table(BRONZE_TRIPS)
    load = Load(fingerprint_source(lake.spark, data_dir, "trips"))
    if table.has(load):
        return table.commit()
    trips = check_schema(
        lake.spark.read.parquet(table_path(data_dir, "trips"), mergeSchema=True),
        "trips",
        True,
    )
    if table.latest():
        known_keys = (
            t.read().select("row_no")
            for t in (table, lake.table(DELETED_TRIPS))
            if t.latest()
        )
        trips = filter_new_keys(trips, reduce(DataFrame.union, known_keys), "row_no")
        if trips.isEmpty():
            return table.commit()
    return table.append(trips, merge_schema=True, load=load)


def ingest_zones(lake: Lake, data_dir: str) -> DataFrame:
    """Refresh the bronze zone lookup and return its stored rows. Rows from zone deliveries are left unchanged."""
    table = lake.table(BRONZE_ZONES)
    zone_lookup = read_table(lake.spark, data_dir, "zone_lookup")
    rows = zone_lookup.selectExpr(
        "*",
        "bigint(NULL) AS line_id",
        "_metadata.file_name",
        "bigint(NULL) AS delivery",
    )
    base = table.latest()
    if base is None:
        table.create(rows)
    else:
        stored = table.read_folders(base).filter("line_id IS NULL")
        if content_fingerprint(
            stored.select(*zone_lookup.columns)
        ) != content_fingerprint(zone_lookup):
            table.rewrite(
                base, stored.agg(collect_set(FILE_COLUMN)).first()[0], rows, "RELOAD"
            )
    return table.read().filter("line_id IS NULL").select(*zone_lookup.columns)


def get_build_name(zones: DataFrame, code_lists: DataFrame) -> str:
    return f"{_BUILD_NAME_PREFIX} {content_fingerprint(zones.unionByName(code_lists, allowMissingColumns=True))}"


def get_source_version(commit: Commit) -> int | None:
    """Return the bronze trips version a downstream table was built from, or None if no build wrote it."""
    return next(
        (
            version
            for name, version in commit.loads.items()
            if name.startswith(_BUILD_NAME_PREFIX)
        ),
        None,
    )


def _build_date_filter(time: str, days: Collection[str]) -> Column:
    return expr(is_in_sql(f"coalesce(string(to_date({time})), '')", days))


class TripLayers:
    """Refreshes the tables derived from one version of the bronze trips.

    Duplicate trips share a pickup time, so each pickup date can be cleaned and aggregated independently. A table built
    from an earlier version with the same zones and code lists is recomputed only for the dates that changed.
    """

    def __init__(self, lake: Lake, load: Load, zones: DataFrame, code_lists: DataFrame):
        self._lake = lake
        self._bronze = lake.table(BRONZE_TRIPS)
        self.load = load
        self.trips = self._bronze.read(load.sequence).select(*COLUMNS["trips"])
        self.cleaned = thread_safe_cache(lambda: lake.read(SILVER_TRIPS))
        self._rules = thread_safe_cache(
            lambda: trip_rules(self.trips, zones, code_lists)
        )
        self._sifted = thread_safe_cache(
            lambda days: ScreenedTrips(self._trips_of(days), self._rules())
        )
        self._days_changed_since = thread_safe_cache(self._days_changed_since)

    def clean(self) -> None:
        silver = DailyTable(self._lake, SILVER_TRIPS, PICKUP)
        if not silver.table.has(self.load):
            days = self._stale_days(SILVER_TRIPS)
            silver.replace(self._sifted(days).cleaned(), self.load, days)

    def quarantine(self) -> None:
        self._refresh(
            QUARANTINED_TRIPS, PICKUP, lambda days: self._sifted(days).invalid()
        )

    def list_copies(self) -> None:
        self._refresh(DUPLICATE_TRIPS, PICKUP, lambda days: self._sifted(days).resent())

    def sum_days(self) -> None:
        self._refresh(
            GOLD_DAILY_METRICS,
            "pickup_date",
            lambda days: daily_metrics(self._cleaned_of(days)),
        )

    def _refresh(
        self,
        name: str,
        time: str,
        compute: Callable[[tuple[str, ...] | None], DataFrame],
    ) -> None:
        if not self._lake.table(name).has(self.load):
            days = self._stale_days(name)
            df = compute(days)
            refreshed = (
                df
                if days is None
                else self._lake.read(name)
                .filter(~_build_date_filter(time, days))
                .unionByName(df)
            )
            self._lake.replace(name, refreshed, self.load)

    def _stale_days(self, name: str) -> tuple[str, ...] | None:
        """Return a table's stale pickup dates ('' for a null pickup), or None if it needs a full refresh."""
        current = self._lake.table(name).latest()
        version = current.loads.get(self.load.name) if current else None
        return None if version is None else self._days_changed_since(version)

    def _days_changed_since(self, version: int) -> tuple[str, ...]:
        """Return the dates whose row count or checksum changed. Comparing digests avoids shuffling the trips."""
        before, after = (
            self._bronze.read_unshared(*versions).select(*self.trips.columns)
            for versions in (
                (version, self.load.sequence),
                (self.load.sequence, version),
            )
        )
        before, after = (
            content_digest(trips, to_date_string(PICKUP).alias("day"))
            for trips in (before, after)
        )
        changed = (
            before.union(after).groupBy(*before.columns).count().filter("count = 1")
        )
        return tuple(day or "" for (day,) in changed.select("day").distinct().collect())

    def _trips_of(self, days: Collection[str] | None) -> DataFrame:
        return (
            self.trips
            if days is None
            else self.trips.filter(_build_date_filter(PICKUP, days))
        )

    def _cleaned_of(self, days: Collection[str] | None) -> DataFrame:
        return (
            self.cleaned()
            if days is None
            else DailyTable(self._lake, SILVER_TRIPS, PICKUP).read(days)
        )


def daily_metrics(cleaned: DataFrame) -> DataFrame:
    """Aggregate trip count, fares, tips and mean duration by pickup date."""
    trip_count = count("*")
    return cleaned.groupBy(to_date(PICKUP).alias("pickup_date")).agg(
        trip_count.alias("trip_count"),
        money_total("fare_amount").alias("fare_total"),
        (F.sum("fare_amount").cast("double") / trip_count).alias("fare_avg"),
        money_total("tip_amount").alias("tip_total"),
        avg(minutes_between(col(PICKUP), col(DROPOFF))).alias("minutes_avg"),
    )


def zone_analytics(cleaned: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate pickups, dropoffs and pickup fares by golden zone. Trips are pre-aggregated by id before the join."""
    per_location = (
        explode_trip_endpoints(cleaned, "fare_amount")
        .groupBy("locationid")
        .agg(
            expr("count_if(is_pickup) AS pickups"),
            expr("count_if(NOT is_pickup) AS dropoffs"),
            expr("sum(IF(is_pickup, fare_amount, NULL)) AS fares"),
        )
    )
    per_zone = (
        with_match_key(zones)
        .join(per_location, "locationid", "left")
        .groupBy("match_key")
        .agg(
            F.min("locationid").alias("locationid"),
            sum_counts("pickups").alias("pickups"),
            sum_counts("dropoffs").alias("dropoffs"),
            money_total("fares").alias("fare_total"),
        )
    )
    fare_avg = try_divide(col("fare_total").cast("double"), "pickups").alias("fare_avg")
    return per_zone.select(
        "locationid", "match_key", "pickups", "dropoffs", "fare_total", fare_avg
    )


def reconcile_layers(lake: Lake) -> DataFrame:
    """Write row counts and fare totals per load date for bronze and each outcome table; raise on a mismatch.

    Bronze is read at the version silver was built from. The report shows whether a newer version exists.
    """
    bronze = lake.table(BRONZE_TRIPS)
    audited_version = get_source_version(lake.table(SILVER_TRIPS).commit())
    latest = bronze.commit().version
    lake.report(
        "layer_versions",
        audited_bronze=latest if audited_version is None else audited_version,
        latest_bronze=latest,
    )
    tables = {
        "bronze": bronze.read(audited_version),
        **{outcome: lake.read(name) for outcome, name in _OUTCOME_TABLES.items()},
    }
    tagged = (
        df.selectExpr(
            "to_date(loaded_at) AS load_date", "fare_amount", f"'{layer}' AS layer"
        )
        for layer, df in tables.items()
    )
    in_layer = {layer: col("layer") == layer for layer in tables}
    counts = (count_if(in_layer[layer]).alias(f"{layer}_rows") for layer in tables)
    fares = (
        money_total(when(in_layer[layer], col("fare_amount"))).alias(f"{layer}_fare")
        for layer in tables
    )
    daily_totals = (
        reduce(DataFrame.union, tagged).groupBy("load_date").agg(*counts, *fares)
    )
    daily_totals = lake.replace("reports/layer_reconciliation", daily_totals)

    def has_mismatch(metric: str) -> Column:
        return col(f"bronze_{metric}") != sum(
            col(f"{outcome}_{metric}") for outcome in _OUTCOME_TABLES
        )

    mismatch = daily_totals.filter(has_mismatch("rows") | has_mismatch("fare")).head()
    if mismatch:
        raise ReconciliationError(f"a load day does not balance: {mismatch.asDict()}")
    return daily_totals


def silver_trips_cleaned(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Overwrite the silver table with valid, deduplicated trips and quarantine the invalid ones."""
    lake = Lake(spark, lake_root)
    source = read_with_inferred_schema(spark, data_dir, "trips")
    trips = check_schema(source, "trips", allow_further=True).select(*COLUMNS["trips"])
    rules = read_trip_rules(trips, data_dir)
    silver = DailyTable(lake, SILVER_TRIPS, PICKUP)
    total, *_ = run_concurrently(
        spark,
        trips.count,
        lambda: silver.replace(clean_trips(trips, rules)),
        lambda: lake.replace(QUARANTINED_TRIPS, filter_invalid_rows(trips, rules)),
    )
    cleaned_count = lake.rows_written(SILVER_TRIPS)
    invalid_count = lake.rows_written(QUARANTINED_TRIPS)
    lake.report(
        "silver_trips",
        kept=cleaned_count,
        invalid=invalid_count,
        duplicates=total - cleaned_count - invalid_count,
    )
    return silver.read()


def silver_zones_standardized(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Overwrite the silver zone table with normalised, deduplicated zones."""
    return Lake(spark, lake_root).replace(
        SILVER_ZONES, standardized_zones(read_zones(spark, data_dir))
    )


def gold_daily_metrics(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Overwrite the gold table of cleaned trip counts, fares, tips and durations per pickup date."""
    return Lake(spark, lake_root).replace(
        GOLD_DAILY_METRICS, daily_metrics(read_cleaned_trips(spark, data_dir))
    )


def gold_zone_analytics(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Overwrite the gold table of pickups, dropoffs and fares per zone; duplicate ids roll up to their golden zone."""
    analytics = zone_analytics(
        read_cleaned_trips(spark, data_dir), read_zones(spark, data_dir)
    )
    return Lake(spark, lake_root).replace(GOLD_ZONE_ANALYTICS, analytics)


def lake_full_build(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Build all eight lake tables, each from its stored upstream tables, and return their row counts.

    Only new source trips are appended to bronze, which preserves corrections and deliveries. Each downstream table
    records its inputs in its commit history. A rerun therefore skips up-to-date tables, resuming an interrupted
    build, and cleans only the affected pickup dates after bronze changes.
    """
    lake = Lake(spark, lake_root)
    code_lists = read_table(spark, data_dir, "code_lists")
    bronze_commit, zone_lookup, build_name = run_concurrently(
        spark,
        lambda: ingest_trips(lake, data_dir),
        lambda: ingest_zones(lake, data_dir),
        lambda: get_build_name(read_table(spark, data_dir, "zone_lookup"), code_lists),
    )
    layers = TripLayers(
        lake, Load(build_name, bronze_commit.version), zone_lookup, code_lists
    )
    zones = with_missing_as_null(zone_lookup)
    replace = partial(lake.replace, load=layers.load)

    def clean_and_aggregate() -> None:
        layers.clean()
        run_concurrently(
            spark,
            layers.sum_days,
            lambda: replace(
                GOLD_ZONE_ANALYTICS, zone_analytics(layers.cleaned(), zones)
            ),
        )

    def standardize_zones() -> None:
        table = lake.table(SILVER_ZONES)
        # The output depends only on the zones, so a new trips version does not require a rebuild.
        if table.has(Load(build_name)):
            table.confirm(layers.load)
        else:
            replace(SILVER_ZONES, standardized_zones(zones))

    run_concurrently(
        spark,
        clean_and_aggregate,
        layers.quarantine,
        layers.list_copies,
        standardize_zones,
        lambda: publish_code_masters(layers.trips, code_lists, lake, layers.load),
    )
    stored = {
        BRONZE_TRIPS: layers.trips,
        BRONZE_ZONES: zone_lookup,
        SILVER_TRIPS: layers.cleaned(),
    }
    return row_counts(
        stored
        | {table: lake.read(table) for table in LAKE_TABLES if table not in stored},
        "table_path",
    )


def layer_reconciliation(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Reconcile bronze rows and fares with cleaned, quarantined and duplicate trips per load date; raise on a mismatch.

    Audited tables are built only if missing; existing ones are not modified.
    """
    lake = Lake(spark, lake_root)
    bronze_commit = lake.table(BRONZE_TRIPS).latest() or ingest_trips(lake, data_dir)
    if missing_tables := [
        name for name in _OUTCOME_TABLES.values() if not lake.table(name).latest()
    ]:
        reference_dfs = [
            read_table(spark, data_dir, name) for name in ("zone_lookup", "code_lists")
        ]
        layers = TripLayers(
            lake,
            Load(get_build_name(*reference_dfs), bronze_commit.version),
            *reference_dfs,
        )
        builders = {
            SILVER_TRIPS: layers.clean,
            QUARANTINED_TRIPS: layers.quarantine,
            DUPLICATE_TRIPS: layers.list_copies,
        }
        run_concurrently(spark, *(builders[name] for name in missing_tables))
    return reconcile_layers(lake)
