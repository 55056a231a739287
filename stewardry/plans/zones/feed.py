"""Zone change feed processing: incremental updates to the master and golden records, and historical lookups."""

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    col,
    explode,
    expr,
    lit,
    nullif,
    size,
    xxhash64,
)

from stewardry.functions.times import MIN_TIMESTAMP, timestamp_ntz_literal
from stewardry.operators.changes import get_latest_changes
from stewardry.operators.dedup import keep_last
from stewardry.operators.graphs import resolve_terminal_nodes
from stewardry.operators.joins import lookup, with_exists_flag
from stewardry.operators.timelines import as_of_join, collapse_runs
from stewardry.plans.zones.golden import (
    MATCH_KEY_COLUMNS,
    golden_zones,
    with_match_key,
    join_pickup_dropoff_zones,
)
from stewardry.session import run_concurrently
from stewardry.sources.keyed import KeyedTable
from stewardry.sources.lake import Lake
from stewardry.sources.scratch import materialize
from stewardry.sources.tables import (
    PICKUP,
    ZONE_TEXT_COLUMNS,
    read_table,
    read_zones,
    with_missing_as_null,
)
from stewardry.sources.versioned import WRITE_COLUMN, Load

# Sort key that orders updates by recency. A null timestamp sorts as the oldest.
RECENCY_COLUMNS = ("updated_at", "update_id")

INITIAL_LOAD = Load("zone list")


def get_valid_updates(updates: DataFrame) -> DataFrame:
    """Return updates with an id and a known op as zone states. The text columns are null unless ``active`` is true."""
    valid_updates = with_missing_as_null(
        updates.filter("locationid IS NOT NULL AND op IN ('upsert', 'delete', 'merge')")
    )
    field_exprs = (
        f"IF(op = 'upsert', {field}, NULL) AS {field}" for field in ZONE_TEXT_COLUMNS
    )
    return valid_updates.selectExpr(
        "locationid", *field_exprs, "op = 'upsert' AS active", *RECENCY_COLUMNS
    )


def _to_initial_state(zones: DataFrame) -> DataFrame:
    """Convert the zone list to the ``get_valid_updates`` schema, with rows that sort before any update."""
    null_recency_exprs = [
        "CAST(NULL AS timestamp_ntz) AS updated_at",
        "CAST(NULL AS bigint) AS update_id",
    ]
    return zones.selectExpr("*", "true AS active", *null_recency_exprs)


def _get_state_history(updates: DataFrame) -> DataFrame:
    """Return one state per zone and timestamp, breaking ties by the highest update_id."""
    return keep_last(
        get_valid_updates(updates).dropna(subset="updated_at"),
        ["locationid", "updated_at"],
        ["update_id"],
    )


def iter_pending_batches(
    zone_table: KeyedTable, updates: DataFrame, batches: int
) -> Iterator[tuple[Load, DataFrame]]:
    """Yield a load and its updates for each update_id range not yet applied to the zone table.

    Range bounds are stable across runs, and each load name includes a hash of the ids in its range, so a
    late-arriving id only causes its own range to be reprocessed. Ids above the last range are split into ``batches``
    new ranges. A load's sequence is the number of ranges remaining after it, so an interrupted run resumes with that
    many batches.
    """
    committed_loads = zone_table.table.commit().loads
    remaining_by_bound = {
        int(match[1]): committed_loads[name]
        for name in committed_loads
        if (match := re.match(r"updates up to (-?\d+)", name))
    }
    upper_bounds = sorted(remaining_by_bound)
    update_id = col("update_id")
    new_updates = (
        updates.filter(update_id > upper_bounds[-1]) if upper_bounds else updates
    )
    min_id, max_id = new_updates.agg(F.min(update_id), F.max(update_id)).first()
    if min_id is not None:
        range_size = (max_id - min_id) // (
            upper_bounds and remaining_by_bound[upper_bounds[-1]] or batches
        ) + 1
        upper_bounds += [
            min(start + range_size - 1, max_id)
            for start in range(min_id, max_id + 1, range_size)
        ]
    batch_index = size(
        F.filter(
            lit(upper_bounds).cast("array<bigint>"), lambda bound: bound < update_id
        )
    )
    ids = updates.select(update_id).distinct().withColumn("number", batch_index)
    batch_hashes = ids.groupBy("number").agg(F.hex(bit_xor(xxhash64(update_id))))
    for batch_index, batch_hash in sorted(batch_hashes.collect()):
        candidates = (
            updates.filter(update_id > upper_bounds[batch_index - 1])
            if batch_index
            else updates
        )
        if (
            name := f"updates up to {upper_bounds[batch_index]}: {batch_hash}"
        ) not in committed_loads:
            yield Load(name, len(upper_bounds) - 1 - batch_index), candidates.filter(
                update_id <= upper_bounds[batch_index]
            )


def apply_updates(zone_table: KeyedTable, updates: DataFrame, load: Load) -> None:
    """Upsert the updates that are newer than the stored rows, recording each zone's previous match key.

    A removed zone is kept as an inactive tombstone row, so an older, late-arriving upsert cannot restore it.
    """
    incoming = get_valid_updates(updates)
    stored_states = zone_table.table.read_folders(zone_table.table.commit()).select(
        "locationid", *RECENCY_COLUMNS, *MATCH_KEY_COLUMNS
    )
    existing = stored_states.join(
        incoming.select("locationid").distinct(), "locationid", "left_semi"
    )
    changes = get_latest_changes(incoming, existing, "locationid", RECENCY_COLUMNS)
    zone_table.upsert(
        _with_match_keys(changes, previous_key="replaced.match_key").drop("replaced"),
        load,
    )


def _with_match_keys(
    states: DataFrame, previous_key: str = "CAST(NULL AS string)"
) -> DataFrame:
    keyed_states = with_match_key(states).withColumn("previous_key", expr(previous_key))
    return keyed_states.withColumn("match_key", expr("IF(active, match_key, NULL)"))


def open_zone_table(lake: Lake, zones: DataFrame) -> KeyedTable:
    """Open the table of current zone states, seeding it from the zone list on first use."""
    table = lake.keyed_table("master/zones_current", ["locationid"])
    table.upsert(_with_match_keys(_to_initial_state(zones)), INITIAL_LOAD)
    return table


def refresh_golden_records(golden_table: KeyedTable, zone_table: KeyedTable) -> None:
    """Apply each pending zone load to the golden table, rebuilding only the affected match groups."""
    loads = zone_table.table.commit().loads
    for name in sorted(loads.keys() - golden_table.table.commit().loads.keys()):
        changes = zone_table.table.read_load(Load(name, loads[name]))
        affected_keys = (
            changes.selectExpr("explode(array(match_key, previous_key)) AS match_key")
            .dropna()
            .distinct()
        )
        # A zone belongs to a group if its latest row referencing that group (by either key) has it as match_key.
        states = zone_table.table.read_folders(zone_table.table.commit())
        group_history = states.withColumn(
            "group", explode(array_distinct(array("match_key", "previous_key")))
        )
        group_history = lookup(
            group_history, affected_keys, {"group": "match_key"}, "left_semi"
        )
        members = keep_last(
            group_history, ["group", "locationid"], [WRITE_COLUMN]
        ).filter("match_key = group")
        golden_table.replace_matching(affected_keys, golden_zones(members), Load(name))


def zone_master_upsert(
    spark: SparkSession, data_dir: str, lake_root: str | None = None, batches: int = 2
) -> DataFrame:
    """Apply upserts, deletes and merges to the stored zone table in batches, and return the active zones.

    Each batch is one commit. The result is independent of batching and of the order in which updates arrive.
    """
    zone_table = open_zone_table(Lake(spark, lake_root), read_zones(spark, data_dir))
    for load, updates in iter_pending_batches(
        zone_table, read_table(spark, data_dir, "zone_updates"), batches
    ):
        apply_updates(zone_table, updates, load)
    return (
        zone_table.read()
        .filter("active")
        .select("locationid", *ZONE_TEXT_COLUMNS, "update_id")
    )


def golden_records_incremental(
    spark: SparkSession, data_dir: str, lake_root: str | None = None, batches: int = 2
) -> DataFrame:
    """Incrementally update the stored golden records from the change feed, matching the result of a full rebuild.

    previous_id is the match key's golden id before any update. The zone and golden tables track their loads
    independently, so the next run recovers from a failure between a batch's two commits.
    """
    lake = Lake(spark, lake_root)
    initial_zones = read_zones(spark, data_dir)
    golden_table = lake.keyed_table("master/golden_zones_current", MATCH_KEY_COLUMNS)
    zone_table, _ = run_concurrently(
        spark,
        lambda: open_zone_table(lake, initial_zones),
        lambda: golden_table.upsert(
            golden_zones(with_match_key(initial_zones)), INITIAL_LOAD
        ),
    )
    refresh_golden_records(golden_table, zone_table)
    for load, updates in iter_pending_batches(
        zone_table, read_table(spark, data_dir, "zone_updates"), batches
    ):
        apply_updates(zone_table, updates, load)
        refresh_golden_records(golden_table, zone_table)
    return golden_table.read().join(
        golden_table.read(version=0).selectExpr(
            *MATCH_KEY_COLUMNS, "locationid AS previous_id"
        ),
        MATCH_KEY_COLUMNS,
        "left",
    )


def zone_history(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 zone history, with one row per validity period from valid_from up to valid_to.

    valid_from is null for the initial state, and valid_to is null for the current state. A no-op update does not
    start a new period, and a delete or merge leaves a gap until the next upsert.
    """
    min_timestamp = timestamp_ntz_literal(MIN_TIMESTAMP)
    states = _to_initial_state(read_zones(spark, data_dir)).withColumn(
        "updated_at", min_timestamp
    )
    states = states.unionByName(
        _get_state_history(read_table(spark, data_dir, "zone_updates"))
    )
    periods = collapse_runs(
        states, "locationid", "updated_at", ["active", *ZONE_TEXT_COLUMNS]
    ).filter("active")
    validity_columns = [
        nullif("started_at", min_timestamp).alias("valid_from"),
        col("next_at").alias("valid_to"),
    ]
    history = periods.select("locationid", *ZONE_TEXT_COLUMNS, *validity_columns)
    return Lake(spark, lake_root).replace("master/zone_history", history)


def trips_zone_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each trip's pickup zone name and borough as of the pickup time.

    status indicates the source of the values: 'original' (the zone list), 'updated', 'retired' or 'unknown'.
    """
    initial_states = read_zones(spark, data_dir).select(
        "locationid",
        timestamp_ntz_literal(MIN_TIMESTAMP).alias("moment"),
        expr("struct('original' AS status, borough, zone_name) AS zone"),
    )
    changes = _get_state_history(
        read_table(spark, data_dir, "zone_updates")
    ).selectExpr(
        "locationid",
        "updated_at",
        "struct(IF(active, 'updated', 'retired') AS status, borough, zone_name)",
    )
    trips = read_table(spark, data_dir, "trips")
    pickups = trips.selectExpr(
        "row_no", "pulocationid AS locationid", f"{PICKUP} AS moment"
    )
    joined = as_of_join(
        pickups,
        initial_states.union(changes),
        "locationid",
        "moment",
        "zone",
        unique_id="row_no",
    )
    return joined.selectExpr(
        "row_no",
        "coalesce(zone.status, 'unknown') AS status",
        "zone.borough",
        "zone.zone_name",
    )


def resolve_merge_chains(updates: DataFrame) -> DataFrame:
    """Follow the latest merges from each merged zone (node) to get its ``final`` id and hop count; null for cycles."""
    merges = updates.filter("op = 'merge'").dropna(subset=["locationid", "merged_into"])
    latest_merges = keep_last(
        merges.select("locationid", "merged_into", *RECENCY_COLUMNS),
        ["locationid"],
        RECENCY_COLUMNS,
    )
    return resolve_terminal_nodes(
        latest_merges.selectExpr("locationid AS node", "merged_into AS successor")
    )


def zone_successor_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each merged zone to its final surviving id, flagging merge chains that contain a cycle."""
    terminal_nodes = resolve_merge_chains(read_table(spark, data_dir, "zone_updates"))
    flagged_nodes = with_exists_flag(
        terminal_nodes,
        "final",
        read_table(spark, data_dir, "zone_lookup").select("locationid"),
        "final_known",
    )
    return flagged_nodes.selectExpr(
        "node AS locationid",
        "final AS final_id",
        "int(hops) AS hops",
        "final IS NULL AS looping",
        "final_known",
    )


def trips_final_zone_remap(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write all trips with both their original zone ids and the final ids after resolving merge chains.

    Pickup and dropoff each get a status of 'missing' (no id), 'looping', 'merged' or 'unchanged'; the first two have
    no final id. A trip is unresolved unless both its final ids are in the zone list.
    """
    lake = Lake(spark, lake_root)
    zone_ids = read_table(spark, data_dir, "zone_lookup").select("locationid")
    terminal_nodes = resolve_merge_chains(read_table(spark, data_dir, "zone_updates"))
    merged = terminal_nodes.selectExpr(
        "node AS locationid",
        "final",
        "IF(final IS NULL, 'looping', 'merged') AS status",
    )
    unchanged = zone_ids.join(merged, "locationid", "left_anti").selectExpr(
        "locationid", "locationid", "'unchanged'"
    )
    id_mapping = with_exists_flag(merged.union(unchanged), "final", zone_ids, "known")
    id_mapping = materialize(
        id_mapping.selectExpr("locationid", "struct(final, status, known) AS fate"),
        "fates",
    )

    trips = read_table(spark, data_dir, "trips")
    remapped = join_pickup_dropoff_zones(trips, id_mapping, "pu", "do").selectExpr(
        *trips.columns,
        *(
            f"IF(`{prefix}` IS NULL, {prefix}locationid, `{prefix}`.final) AS final_{prefix}"
            for prefix in ("pu", "do")
        ),
        *(
            f"IF({prefix}locationid IS NULL, 'missing', coalesce(`{prefix}`.status, 'unchanged')) AS {prefix}_status"
            for prefix in ("pu", "do")
        ),
        "NOT coalesce(pu.known AND `do`.known, false) AS unresolved",
    )
    stored_trips = lake.replace("silver/trips_final_zones", remapped)
    count_exprs = (
        "count_if('merged' IN (pu_status, do_status)) AS remapped",
        "count_if(unresolved) AS unresolved",
    )
    lake.report(
        "trips_final_zones", **stored_trips.selectExpr(*count_exprs).first().asDict()
    )
    return stored_trips.select(
        "row_no", "final_pu", "final_do", "pu_status", "do_status", "unresolved"
    )
