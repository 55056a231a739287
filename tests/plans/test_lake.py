"""Tests for the lake jobs: persisted output, failure recovery and idempotency."""

import os
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter

from stewardry.plans.lake import equivalent_sql as sql
from stewardry.plans.lake import incremental, layers, raw_loads, versions
from stewardry.plans.trips import corrections, quality
from stewardry.plans.zones import deliveries
from stewardry.sources.lake import Lake
from stewardry.sources.tables import (
    SchemaMismatchError,
    read_table,
    get_schema_ddl,
    table_path,
)
from stewardry.sources.versioned import TableExistsError
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    count_files_read,
    collect_rows,
    get_scans,
)
from tests.folders import read_report, write_rows
from tests.mishaps import stopping_at
from tests.odd_rows import CODE_LISTS, TRIPS, ZONES, trip
from tests.sources.test_inputs import write_raw_trips


def make_correction_row(
    correction_id: int, row_no: int, op: str, pickup: str = "2025-07-01 08:00:00"
) -> tuple:
    return (
        correction_id,
        row_no,
        op,
        None,
        1,
        pickup,
        "2025-07-01 08:10:00",
        1,
        2,
        Decimal("11.00"),
        None,
    )


def get_table_versions(lake) -> dict[str, int]:
    return {name: lake.table(name).commit().version for name in layers.LAKE_TABLES}


@pytest.fixture
def scans(monkeypatch) -> list[str]:
    """Record the scans in the query plan of every Parquet write."""
    recorded_scans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer: DataFrameWriter, *args, **kwargs) -> None:
        recorded_scans.extend(get_scans(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return recorded_scans


def count_scans(scans: list[str], table: str, column: str) -> int:
    return sum(table in scan and column in scan for scan in scans)


def test_build_deduplicates_bronze_once(spark, odd_dir, scans):
    assert_matches_sql(
        layers.lake_full_build(spark, odd_dir), odd_dir, sql.LAKE_ROW_COUNTS
    )
    assert count_scans(scans, layers.BRONZE_TRIPS, "tip_amount") == 3


def test_reconciliation_does_not_revalidate_trips_for_quarantine_or_duplicates(
    spark, odd_dir, scans
):
    assert_matches_sql(
        layers.layer_reconciliation(spark, odd_dir), odd_dir, sql.LAYER_RECONCILIATION
    )
    assert count_scans(scans, layers.BRONZE_TRIPS, "tip_amount") == 3
    # Each pass looks up the pickup zone and the dropoff zone.
    assert count_scans(scans, "zone_lookup", "locationid") == 3 * 2


def test_build_routes_trips_with_nulls_and_duplicate_ids(spark, data_folder, lake):
    repeated = trip(1)
    null_id = trip(None, vendorid=2)
    null_pickup = trip(5, tpep_pickup_datetime=None)
    original, duplicate = (
        trip(row_no, passenger_count=None, store_and_fwd_flag=None) for row_no in (2, 3)
    )
    same_id = trip(3, passenger_count=4)
    null_zone = trip(2, pulocationid=None)
    trips = [
        repeated,
        repeated,
        null_id,
        duplicate,
        original,
        same_id,
        null_zone,
        null_pickup,
        null_pickup,
    ]
    layers.lake_full_build(
        spark,
        data_folder(trips=trips, zone_lookup=ZONES, code_lists=CODE_LISTS),
        lake.root,
    )
    assert_same_rows(
        lake.read(layers.SILVER_TRIPS), [repeated, null_id, original, same_id]
    )
    assert_same_rows(lake.read(layers.DUPLICATE_TRIPS), [duplicate])
    invalid = [
        (*null_zone, "pickup_zone_exists"),
        *[(*null_pickup, "pickup_time_valid,dropoff_after_pickup")] * 2,
    ]
    assert_same_rows(lake.read(quality.QUARANTINED_TRIPS), invalid)


def test_interrupted_build_resumes_without_rewriting_tables(spark, odd_dir, lake):
    with stopping_at(layers.SILVER_TRIPS, 0):
        layers.lake_full_build(spark, odd_dir, lake.root)
    assert lake.table(layers.SILVER_TRIPS).latest() is None

    assert_matches_sql(
        layers.lake_full_build(spark, odd_dir, lake.root), odd_dir, sql.LAKE_ROW_COUNTS
    )
    assert set(get_table_versions(lake).values()) == {0}
    assert_matches_sql(lake.read(layers.SILVER_TRIPS), odd_dir, sql.CLEANED_TRIPS)
    assert_matches_sql(lake.read(layers.SILVER_ZONES), odd_dir, sql.STANDARDIZED_ZONES)
    assert_matches_sql(lake.read(layers.GOLD_DAILY_METRICS), odd_dir, sql.DAILY_METRICS)
    assert_matches_sql(
        lake.read(layers.GOLD_ZONE_ANALYTICS), odd_dir, sql.ZONE_ANALYTICS
    )


def test_changed_source_is_reingested_and_rebuilds_downstream_tables(
    spark, data_folder, lake
):
    data_dir = data_folder(trips=[trip(1)], zone_lookup=ZONES, code_lists=CODE_LISTS)
    layers.lake_full_build(spark, data_dir, lake.root)
    write_rows(table_path(data_dir, "trips"), "trips", [trip(1), trip(2, vendorid=9)])
    layers.lake_full_build(spark, data_dir, lake.root)
    assert get_table_versions(lake) == dict.fromkeys(layers.LAKE_TABLES, 1) | {
        deliveries.BRONZE_ZONES: 0
    }
    assert_same_rows(
        lake.read("master/vendors"), [(1, True, "First Meters", 1), (9, False, None, 1)]
    )
    assert_same_rows(
        lake.read(quality.QUARANTINED_TRIPS).select("row_no", "failed_rules"),
        [(2, "vendor_valid")],
    )


def test_zones_are_restandardized_only_when_changed(spark, data_folder, lake):
    tables = {
        "trips": [trip(1)],
        "code_lists": CODE_LISTS,
        "trip_corrections": [make_correction_row(1, 1, "upsert")],
    }
    data_dir = data_folder(zone_lookup=ZONES, **tables)
    table = lake.table(layers.SILVER_ZONES)
    incremental.lake_corrections_refresh(spark, data_dir, lake.root)
    layers.lake_full_build(spark, data_dir, lake.root)
    assert [commit.folders for commit in table.commits()] == [
        table.commit(0).folders
    ] * 2
    assert_matches_sql(table.read(), data_dir, sql.STANDARDIZED_ZONES)

    updated_dir = data_folder(
        zone_lookup=[*ZONES, (909, "Hills", "New", None)], **tables
    )
    layers.lake_full_build(spark, updated_dir, lake.root)
    assert_matches_sql(table.read(), updated_dir, sql.STANDARDIZED_ZONES)


def test_bronze_corrections_propagate_to_silver_on_next_build(spark, data_folder, lake):
    data_dir = data_folder(
        trips=[trip(1)],
        zone_lookup=ZONES,
        code_lists=CODE_LISTS,
        trip_corrections=[make_correction_row(1, 1, "upsert")],
        zone_csv_lines=[(1, "again.csv", 2, "1,Harbor,Old Quay,Port")],
    )
    jobs = (
        layers.lake_full_build,
        versions.trips_corrections_merge,
        deliveries.zones_bronze_ingest,
    )
    for job in (*jobs, layers.lake_full_build):
        job(spark, data_dir, lake.root)
    assert_same_rows(
        lake.read(layers.SILVER_TRIPS), [trip(1, fare_amount=Decimal("11.00"))]
    )
    assert_matches_sql(lake.read(layers.SILVER_ZONES), data_dir, sql.STANDARDIZED_ZONES)


def test_cleaning_reports_counts_and_rejects_schema_mismatch(spark, data_folder, lake):
    trips = [
        trip(1),
        trip(2),
        trip(3, fare_amount=None),
        trip(4, fare_amount=None),
        trip(5, passenger_count=2),
    ]
    data_dir = data_folder(trips=trips, zone_lookup=ZONES, code_lists=CODE_LISTS)
    assert_same_rows(
        layers.silver_trips_cleaned(spark, data_dir, lake.root), [trips[0], trips[4]]
    )
    assert read_report(lake, "silver_trips") == {
        "kept": 2,
        "invalid": 2,
        "duplicates": 1,
    }

    write_rows(table_path(data_dir, "trips"), "trip_corrections", [])
    with pytest.raises(SchemaMismatchError):
        layers.silver_trips_cleaned(spark, data_dir, lake.root)


def test_union_of_quarantined_and_valid_trips_equals_input_after_rerun(
    spark, odd_dir, lake
):
    for _ in range(2):
        quality.trip_quarantine(spark, odd_dir, lake.root)
    assert_same_rows(
        lake.read(quality.QUARANTINED_TRIPS)
        .drop("failed_rules")
        .union(lake.read("silver/trips_valid")),
        TRIPS,
    )


def test_reconciliation_fails_when_layer_is_missing_a_trip(spark, data_folder, lake):
    data_dir = data_folder(
        trips=[trip(1), trip(2, vendorid=2)], zone_lookup=ZONES, code_lists=CODE_LISTS
    )
    layers.layer_reconciliation(spark, data_dir, lake.root)
    lake.replace(
        layers.SILVER_TRIPS, lake.read(layers.SILVER_TRIPS).filter("row_no = 1")
    )
    with pytest.raises(layers.ReconciliationError):
        layers.reconcile_layers(lake)
    with pytest.raises(layers.ReconciliationError):
        layers.layer_reconciliation(spark, data_dir, lake.root)
    assert lake.table(layers.BRONZE_TRIPS).commit().version == 0


@pytest.mark.parametrize(
    "order",
    ["ingest merge build audit", "audit merge ingest", "build ingest merge audit"],
)
def test_jobs_sharing_a_lake_preserve_deliveries_corrections_and_deletes(
    spark, data_folder, lake, order
):
    trips = [trip(1), trip(2, vendorid=2), trip(3, vendorid=None)]
    tables = {
        "zone_lookup": ZONES,
        "code_lists": CODE_LISTS,
        "trip_corrections": [
            make_correction_row(1, 1, "upsert"),
            make_correction_row(2, 2, "delete"),
        ],
        "zone_csv_lines": [(1, "again.csv", 2, "1,Harbor,Old Quay,Port")],
    }
    jobs = {
        "ingest": deliveries.zones_bronze_ingest,
        "merge": versions.trips_corrections_merge,
        "build": layers.lake_full_build,
        "audit": layers.layer_reconciliation,
    }
    for name in order.split():
        jobs[name](spark, data_folder(trips=trips, **tables), lake.root)

    updated_dir = data_folder(
        trips=[*trips, trip(4)],
        **tables | {"zone_lookup": [*ZONES, (909, "Hills", "New", None)]},
    )
    counts = dict(collect_rows(layers.lake_full_build(spark, updated_dir, lake.root)))
    assert (
        counts[deliveries.BRONZE_ZONES]
        == len(ZONES) + 1
        == lake.read(deliveries.BRONZE_ZONES).count() - 1
    )
    assert_same_rows(
        lake.read(layers.BRONZE_TRIPS).select("row_no", "fare_amount"),
        [(1, 11), (3, 10), (4, 10)],
    )
    assert_same_rows(
        layers.reconcile_layers(lake), [(date(2025, 7, 1), 3, 2, 1, 0, 31, 21, 10, 0)]
    )


def test_corrections_propagate_to_gold_for_affected_days_after_interruption(
    spark, data_folder, lake
):
    def make_trip_on_day(row_no: int, day: int):
        return trip(row_no, tpep_pickup_datetime=datetime(2025, 6, day))

    correction_rows = [
        make_correction_row(1, 1, "delete"),
        make_correction_row(2, 3, "upsert"),
    ]
    trips = [
        make_trip_on_day(1, 1),
        make_trip_on_day(2, 1),
        make_trip_on_day(3, 2),
        make_trip_on_day(4, 3),
    ]
    data_dir = data_folder(
        trips=trips,
        zone_lookup=ZONES,
        code_lists=CODE_LISTS,
        trip_corrections=correction_rows,
    )
    with stopping_at(layers.GOLD_DAILY_METRICS, 1):
        incremental.lake_corrections_refresh(spark, data_dir, lake.root)
    for _ in range(2):
        daily_df = incremental.lake_corrections_refresh(
            spark, data_dir, lake.root
        ).filter("table_name = 'daily_metrics'")
        assert_same_rows(
            daily_df.drop("table_name", "locationid"),
            [
                (date(2025, 6, 1), 1, 10, 1, 10),
                (date(2025, 6, 2), 1, 10, 0, 0),
                (date(2025, 6, 3), 1, 10, 1, 10),
                (date(2025, 7, 1), 0, 0, 1, 11),
            ],
        )
    assert (
        lake.rows_written(layers.SILVER_TRIPS) == 2
        and lake.read(layers.GOLD_DAILY_METRICS).count() == 3
    )
    assert lake.table(layers.BRONZE_TRIPS).commit().version == 1


def test_refresh_groups_by_all_content_columns_only_for_duplicates(
    spark, data_folder, lake, monkeypatch
):
    df_class = type(spark.range(0))
    grouped_row_counts = []
    original_group_by = df_class.groupBy

    def group_by_spy(df, *keys):
        if set(map(str, keys)) >= set(quality.TRIP_CONTENT_COLUMNS):
            grouped_row_counts.append(df.count())
        return original_group_by(df, *keys)

    monkeypatch.setattr(df_class, "groupBy", group_by_spy)
    trips = [trip(row_no, trip_distance=float(row_no % 97)) for row_no in range(100)]
    correction_rows = [
        make_correction_row(1, 0, "delete"),
        make_correction_row(2, 50, "delete"),
    ]
    data_dir = data_folder(
        trips=trips,
        zone_lookup=ZONES,
        code_lists=CODE_LISTS,
        trip_corrections=correction_rows,
    )
    daily_df = incremental.lake_corrections_refresh(spark, data_dir, lake.root).filter(
        "table_name = 'daily_metrics'"
    )
    assert_same_rows(daily_df.select("previous_count", "trip_count"), [(97, 96)])
    assert_same_rows(lake.read(layers.DUPLICATE_TRIPS).select("row_no"), [(98,), (99,)])
    assert max(grouped_row_counts) == 6


def test_refresh_detects_changed_days_from_corrected_trips_only(
    spark, data_folder, lake, monkeypatch
):
    original_digest = layers.content_digest
    hashed_ids = []

    def digest_spy(df, *group_keys):
        hashed_ids.append(sorted(row.row_no for row in collect_rows(df)))
        return original_digest(df, *group_keys)

    monkeypatch.setattr(layers, "content_digest", digest_spy)
    trips = [
        trip(day, tpep_pickup_datetime=datetime(2025, 6, day)) for day in range(1, 11)
    ]
    correction_rows = [
        make_correction_row(1, 1, "delete"),
        make_correction_row(2, 2, "upsert"),
        make_correction_row(3, 99, "upsert"),
    ]
    data_dir = data_folder(
        trips=trips,
        zone_lookup=ZONES,
        code_lists=CODE_LISTS,
        trip_corrections=correction_rows,
    )
    with stopping_at(layers.BRONZE_TRIPS, 1):
        incremental.lake_corrections_refresh(spark, data_dir, lake.root)
    gold_diff_df = incremental.lake_corrections_refresh(spark, data_dir, lake.root)
    assert_matches_sql(gold_diff_df, data_dir, sql.GOLD_BEFORE_AND_AFTER)
    assert hashed_ids == [[1, 2], [2, 99]]


@pytest.mark.parametrize("corrected", [[], [9], [1, 2, 9]])
def test_change_tracking_does_not_affect_merge_with_duplicate_or_null_ids(
    spark, data_folder, tmp_path, corrected
):
    trips = [
        trip(1),
        trip(1, vendorid=2),
        trip(2),
        trip(2),
        trip(None),
        trip(3, tpep_pickup_datetime=None),
    ]
    correction_rows = [
        make_correction_row(row_no, row_no, "delete" if row_no == 2 else "upsert")
        for row_no in corrected
    ]
    data_dir = data_folder(
        trips=trips,
        trip_corrections=[
            *correction_rows,
            *correction_rows,
            make_correction_row(20, None, "upsert"),
        ],
    )
    baseline_lake = Lake(spark, tmp_path / "plain")
    tracked_lake = Lake(spark, tmp_path / "keeping")
    versions.apply_corrections(baseline_lake, data_dir)
    versions.apply_corrections(tracked_lake, data_dir, keep_changes=True)

    table = tracked_lake.table(layers.BRONZE_TRIPS)
    assert table.read().dtypes == baseline_lake.read(layers.BRONZE_TRIPS).dtypes
    assert_same_rows(table.read(), baseline_lake.read(layers.BRONZE_TRIPS))
    unchanged_df = (
        table.read(1).exceptAll(table.read_unshared(1, 0)).drop("correction_id")
    )
    assert_same_rows(unchanged_df, table.read(0).exceptAll(table.read_unshared(0, 1)))


def test_tracked_changes_do_not_hide_changes_from_other_versions(
    data_folder, frame, lake
):
    data_dir = data_folder(
        trips=[trip(1), trip(2)], trip_corrections=[make_correction_row(1, 1, "delete")]
    )
    table = versions.open_bronze_trips(lake, data_dir)
    table.append(frame(get_schema_ddl("trips"), [trip(3)]))
    versions.apply_corrections(lake, data_dir, keep_changes=True)
    table.restore(0)
    for version_pair, expected in {
        (0, 2): [(1, "delete"), (3, "insert")],
        (2, 3): [(1, "insert"), (3, "delete")],
    }.items():
        assert_same_rows(
            versions.compare_versions(table, *version_pair).select(
                "row_no", "change_type"
            ),
            expected,
        )


def test_conversion_can_be_rerun_after_interruption_but_not_after_success(
    spark, odd_dir, lake
):
    args = (spark, table_path(odd_dir, "lake_objects"), lake.root, "listing")
    with stopping_at("bronze/listing", 0):
        versions.convert_to_bronze(*args)
    bronze_df = versions.convert_to_bronze(*args)
    report = read_report(lake, "bronze_listing")
    assert (report["version"], report["rows"], report["columns"]) == (
        0,
        bronze_df.count(),
        4,
    )
    with pytest.raises(TableExistsError):
        versions.convert_to_bronze(*args)


@pytest.mark.parametrize(
    ("count", "flagged", "last_flagged"), [(0, 0, None), (3, 3, 1), (12, 10, 22)]
)
def test_schema_evolution_adds_flag_and_sets_it_on_first_rows(
    spark, data_folder, count, flagged, last_flagged
):
    data_dir = data_folder(trips=[trip(3 * i - 5) for i in reversed(range(count))])
    v0, v1, v2 = sorted(collect_rows(versions.trips_version_evolution(spark, data_dir)))
    assert v0[2:] == ("CREATE", count, 15, None, None, 10 * count)
    assert v1[2:] == ("OVERWRITE", count, 16, 0, None, 10 * count)
    assert v2[2:] == ("OVERWRITE", count, 16, flagged, last_flagged, 10 * count)
    assert v0.committed_at < v1.committed_at < v2.committed_at


def test_replaying_committed_loads_adds_no_version(spark, odd_dir, lake):
    versions.trips_time_travel(spark, odd_dir, lake.root)
    assert_matches_sql(
        versions.trips_time_travel(spark, odd_dir, lake.root),
        odd_dir,
        sql.VERSIONS_BY_LOAD,
    )


def test_source_mtime_change_adds_no_version_and_new_trip_loads_only_its_period(
    spark, data_folder, lake
):
    trips = [trip(1), trip(2, vendorid=2, loaded_at=datetime(2025, 8, 5))]
    data_dir = data_folder(trips=trips, zone_lookup=ZONES, code_lists=CODE_LISTS)
    jobs = versions.trips_time_travel, incremental.daily_metrics_restatement
    initial_results = [collect_rows(job(spark, data_dir, lake.root)) for job in jobs]
    os.utime(table_path(data_dir, "trips"), (0, 0))
    for job, expected in zip(jobs, initial_results):
        assert_same_rows(job(spark, data_dir, lake.root), expected)

    write_rows(
        table_path(data_dir, "trips"), "trips", [*trips, trip(3, passenger_count=4)]
    )
    assert versions.trips_time_travel(spark, data_dir, lake.root).count() == 8
    daily_df = incremental.daily_metrics_restatement(spark, data_dir, lake.root)
    assert_same_rows(daily_df, [(date(2025, 7, 1), 3, 30, 2, 20, "restated")])
    assert_same_rows(lake.read(incremental.DAILY_TOTALS), [(date(2025, 7, 1), 3, 30)])


def test_single_correction_rewrites_one_file_and_diff_skips_the_rest(
    spark, data_folder, frame, lake
):
    table = lake.table(layers.BRONZE_TRIPS)
    table.create(
        frame(get_schema_ddl("trips"), map(trip, range(60))).repartitionByRange(
            6, "row_no"
        )
    )
    data_dir = data_folder(trip_corrections=[make_correction_row(1, 25, "upsert")])
    assert versions.trips_corrections_merge(spark, data_dir, lake.root).count() == 60
    assert (
        lake.rows_written(layers.BRONZE_TRIPS) == 10
        and count_files_read(table.read()) == 6
    )
    assert (
        count_files_read(table.read_unshared(0, 1))
        == count_files_read(table.read_unshared(1, 0))
        == 1
    )
    assert_same_rows(
        versions.compare_versions(table, 0, 1), [(25, "update", "fare_amount", 10, 11)]
    )


def test_restore_audit_reports_every_version(frame, lake):
    table = lake.table("things")
    table.create(
        frame(get_schema_ddl("trips"), [trip(1), trip(2), trip(3, fare_amount=None)])
    )
    table.overwrite(
        frame(get_schema_ddl("trips"), [trip(1), trip(2, vendorid=2), trip(4), trip(5)])
    )
    expected = [(0, 3, 20, 0, False), (1, 4, 40, 2, False), (2, 3, 20, 0, True)]
    assert_same_rows(versions.restore_and_audit(table, 0), expected)


def test_append_with_different_schema_requires_merge_schema(frame, lake):
    table = lake.table("things")
    new_schema_df = frame("size int, id int", [(9, 2)])
    assert_same_rows(
        versions.append_delivery(table, frame("id int, name string", [(1, "a")])),
        [(1, "a", 0)],
    )
    with pytest.raises(SchemaMismatchError):
        versions.append_delivery(table, new_schema_df)
    assert_same_rows(
        versions.append_delivery(table, new_schema_df, merge_schema=True),
        [(1, "a", None, 1), (2, None, 9, 1)],
    )


def test_raw_monthly_loads_are_idempotent_and_support_schema_evolution(
    spark, empty_dir, lake, tmp_path
):
    write_raw_trips(tmp_path / "july.parquet", [5.0, 4.0])
    write_raw_trips(tmp_path / "august.parquet", [3.0])
    raw_loads.load_raw_delivery(spark, f"{tmp_path}/july.parquet", lake.root, "raw")
    with stopping_at("bronze/raw", 1):
        raw_loads.load_raw_delivery(
            spark, f"{tmp_path}/august.parquet", lake.root, "raw"
        )
    for month in ("august", "july"):
        table = raw_loads.load_raw_delivery(
            spark, f"{tmp_path}/{month}.parquet", lake.root, "raw"
        )
    versions.trips_version_evolution(
        spark, empty_dir, lake.root, flagged=1, table_name="raw"
    )
    assert_same_rows(
        table.read().select(
            "row_no", "delivery", "version", "fare_amount", "airport_fee", "processed"
        ),
        [
            (1, "july", 0, 5.0, 1.0, True),
            (2, "july", 0, 4.0, 1.0, False),
            (3, "august", 1, 3.0, 1.0, False),
        ],
    )


def test_converted_table_without_row_numbers_supports_schema_evolution(
    spark, empty_dir, lake, tmp_path
):
    write_raw_trips(tmp_path / "raw.parquet", [5.0, 3.0, 4.0])
    versions.trips_bronze_convert(
        spark, empty_dir, lake.root, f"{tmp_path}/raw.parquet"
    )
    history_df = versions.trips_version_evolution(
        spark, empty_dir, lake.root, flagged=2
    )
    assert_same_rows(
        history_df.select("version", "processed_count"), [(0, None), (1, 0), (2, 2)]
    )
    assert_same_rows(
        lake.read(layers.BRONZE_TRIPS).filter("processed").select("fare_amount"),
        [(5.0,), (3.0,)],
    )


def test_rerun_ingests_late_arriving_trips_for_loaded_period(spark, data_folder, lake):
    trips = [trip(1), trip(2, vendorid=2)]
    for source_trips in (trips[:1], trips):
        data_dir = data_folder(
            trips=source_trips, zone_lookup=ZONES, code_lists=CODE_LISTS
        )
        versions.trips_time_travel(spark, data_dir, lake.root, cutoffs=[])
        daily_df = incremental.daily_metrics_restatement(spark, data_dir, lake.root)
    assert_same_rows(lake.read("bronze/trip_loads"), trips)
    assert_same_rows(daily_df.select("trip_count"), [(2,)])


def test_merge_rewrites_only_affected_loads(spark, data_folder, frame, lake):
    table = lake.table(layers.BRONZE_TRIPS)
    initial_commit = table.create(frame(get_schema_ddl("trips"), [trip(1)]))
    table.append(
        frame(get_schema_ddl("trips"), [trip(2), trip(3), trip(4)]).coalesce(1)
    )
    correction_rows = [
        make_correction_row(1, 2, "upsert"),
        make_correction_row(2, 3, "delete"),
        make_correction_row(3, 9, "upsert"),
    ]
    data_dir = data_folder(
        trip_corrections=[
            *correction_rows,
            make_correction_row(4, 1, "upsert", pickup="yesterday"),
        ]
    )

    merged_df = versions.trips_corrections_merge(spark, data_dir, lake.root)
    assert_same_rows(
        merged_df.select("row_no", "correction_id"),
        [(1, None), (2, 1), (4, None), (9, 3)],
    )
    assert table.commit().folders[:-1] == initial_commit.folders
    assert (
        read_report(lake, "trip_corrections_merge").items()
        >= {"inserted": 1, "updated": 1, "deleted": 1}.items()
    )
    rejected_df = lake.read("quarantine/trip_corrections").select(
        "tpep_pickup_datetime", "verdict"
    )
    assert_same_rows(rejected_df, [("yesterday", "bad_pickup")])
    assert_same_rows(
        versions.trips_version_diff(spark, data_dir, lake.root, between=(1, 2)),
        [
            (2, "update", "fare_amount", 10, 11),
            (3, "delete", None, 10, None),
            (9, "insert", None, None, 11),
        ],
    )
    assert_same_rows(
        versions.trips_corrections_merge(spark, data_dir, lake.root), merged_df
    )


def test_each_rejected_correction_is_quarantined_once(spark, odd_dir, lake):
    rejected_df = corrections.correction_validation(spark, odd_dir, lake.root).filter(
        "verdict != 'ok'"
    )
    quarantined_df = lake.read("quarantine/trip_corrections")
    assert_same_rows(quarantined_df.select(rejected_df.columns), rejected_df)
    assert set(quarantined_df.columns) > set(
        read_table(spark, odd_dir, "trip_corrections").columns
    )


def test_interrupted_restatement_is_idempotent_and_writes_only_changed_days(
    spark, data_folder, lake
):
    late_load_time = datetime(2025, 8, 5)
    june_pickup = datetime(2025, 6, 1)
    trips = [
        trip(1),
        trip(2, tpep_pickup_datetime=june_pickup),
        trip(3, loaded_at=late_load_time),
        trip(4, vendorid=2, loaded_at=late_load_time),
    ]
    data_dir = data_folder(trips=trips, zone_lookup=ZONES, code_lists=CODE_LISTS)
    with stopping_at(incremental.DAILY_TOTALS, 1):
        incremental.daily_metrics_restatement(spark, data_dir, lake.root)
    for _ in range(2):
        daily_df = incremental.daily_metrics_restatement(spark, data_dir, lake.root)
        assert_same_rows(
            daily_df.select("trip_count", "status"), [(1, "unchanged"), (2, "restated")]
        )
    assert lake.rows_written(incremental.DAILY_TOTALS) == 1
