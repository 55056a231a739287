"""Tests for the persisted output of the governance jobs and for quality rule discovery."""

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stewardry.plans.governance import dictionary, enforcement, retention
from stewardry.plans.models.rules import DISCOVERED_RULES, quality_rule_discovery
from stewardry.plans.trips.quality import trip_quality_report
from tests.comparing import assert_same_rows, collect_rows
from tests.folders import read_report, read_rows
from tests.odd_rows import CODE_LISTS, ZONES, trip


def read_fares_from_all_files(root_dir: str) -> set[Decimal | None]:
    parquet_files = map(pq.ParquetFile, Path(root_dir).rglob("*.parquet"))
    return {
        row["fare_amount"]
        for f in parquet_files
        if "fare_amount" in f.schema.names
        for row in f.read().to_pylist()
    }


def test_purge_erases_expired_values_from_all_files_and_preserves_source(
    spark, data_folder, lake
):
    pickups = [
        datetime(2025, 6, 1),
        datetime(2025, 7, 14),
        datetime(2025, 7, 15),
        datetime(2025, 9, 1),
    ]
    trips = [
        trip(i, tpep_pickup_datetime=pickup, fare_amount=Decimal(i))
        for i, pickup in enumerate(pickups)
    ]
    data_dir = data_folder(trips=trips)

    retention.trip_retention_purge(spark, data_dir, lake.root)
    assert read_fares_from_all_files(lake.root) == {None, 2, 3}
    files_before = set(Path(lake.root).rglob("*.parquet"))

    retention.trip_retention_purge(spark, data_dir, lake.root, as_of="2032-08-01")
    assert read_fares_from_all_files(lake.root) == {None, 3}
    assert {path.parent.name for path in files_before if not path.exists()} == {
        "month=2025-07-01"
    }
    assert read_report(lake, "trip_retention") == {
        "as_of": "2032-08-01",
        "kept": 1,
        "expired": 3,
    }
    assert read_rows(data_dir, "trips") == trips


def test_purge_rerun_ingests_new_trips_without_restoring_erased_values(
    spark, data_folder, lake
):
    old_trip = trip(1)
    new_trip = trip(2, tpep_pickup_datetime=datetime(2025, 8, 1))
    retention.trip_retention_purge(spark, data_folder(trips=[old_trip]), lake.root)
    purged_df = retention.trip_retention_purge(
        spark, data_folder(trips=[old_trip, new_trip]), lake.root, as_of="2026-01-01"
    )
    assert_same_rows(
        purged_df.select("row_no", "expired", "fare_amount"),
        [(1, True, None), (2, False, 10)],
    )


def test_expired_values_are_never_written(spark, data_folder, lake, monkeypatch):
    monkeypatch.setattr(retention.RetainedCopy, "_purge", None)
    retention.trip_retention_purge(spark, data_folder(trips=[trip(1)]), lake.root)
    assert read_fares_from_all_files(lake.root) == {None}


def test_per_column_retention_applies_even_after_pickup_time_is_erased(
    spark, data_folder, lake
):
    policies = [
        (" TPEP_pickup_datetime", "1 Year "),
        ("fare_amount", "2 years"),
        ("fare_amount", "7 years"),
        ("vendorid", "7 years"),
        ("vendorid", "Permanent"),
        ("tip_amount", "soon"),
        ("row_no", "1 year"),
    ]
    trips = [
        trip(day, tpep_pickup_datetime=datetime(2025, 7, day), fare_amount=Decimal(day))
        for day in (14, 15)
    ]
    data_dir = data_folder(
        trips=trips,
        data_dictionary=[(name, *[None] * 4, policy) for name, policy in policies],
    )
    for as_of in ("2030-01-01", "2032-07-15", "2032-07-15"):
        purged_df = retention.dictionary_retention_purge(
            spark, data_dir, lake.root, as_of
        )
    actual_df = purged_df.select(
        "row_no", "vendorid", "tpep_pickup_datetime", "fare_amount", "erased_values"
    )
    assert_same_rows(actual_df, [(14, 1, None, None, 2), (15, 1, None, 15, 1)])
    assert read_fares_from_all_files(lake.root) == {None, 15}
    report = read_report(lake, "dictionary_retention")["columns"]
    assert report["fare_amount"] == {"years": 7, "problem": "conflicting", "erased": 1}
    problems = [
        report[name]["problem"]
        for name in ("tpep_pickup_datetime", "vendorid", "tip_amount", "loaded_at")
    ]
    assert problems == [None, "conflicting", "unreadable", "missing"]


def test_export_drops_newly_restricted_column(spark, data_folder, lake):
    for sensitivity, expected_fares in (("Low", {10}), ("High", {None})):
        data_dir = data_folder(
            trips=[trip(1)],
            data_dictionary=[("Fare_amount", None, None, None, sensitivity, None)],
        )
        dictionary.trips_restricted_export(spark, data_dir, lake.root)
        assert read_fares_from_all_files(lake.root) == expected_fares
    report = read_report(lake, "trips_restricted_columns")
    assert report["released"] == ["row_no"] and len(report["withheld"]) == 14


def test_lists_expired_and_untagged_objects(spark, data_folder, lake):
    objects = [
        ("tmp/old", 1, datetime(2025, 1, 1), [("Owner", "desk")]),
        (
            "tmp/new",
            2,
            datetime(2025, 1, 2),
            [(tag, "x") for tag in retention.REQUIRED_TAGS],
        ),
        ("kept/", 0, datetime(2020, 1, 1), None),
    ]
    data_dir = data_folder(lake_objects=objects)
    retention.lake_object_expiry(
        spark, data_dir, lake.root, prefix="tmp/", days=2, as_of="2025-01-03"
    )
    retention.lake_tag_audit(spark, data_dir, lake.root)
    assert_same_rows(
        lake.read("review/objects_to_delete"), [("tmp/old", 1, datetime(2025, 1, 3))]
    )
    assert_same_rows(
        lake.read("review/untagged_objects"), [("tmp/old", "Classification,Domain")]
    )


def test_discovers_foreign_keys_in_sample_trips(spark, sample_dir):
    best_fit_df = dictionary.trip_reference_discovery(spark, sample_dir).filter(
        "best_fit"
    )
    references = {(row.column_name, row.key_set) for row in collect_rows(best_fit_df)}
    assert references >= {
        ("pulocationid", "zone_lookup"),
        ("dolocationid", "zone_lookup"),
        ("vendorid", "code_lists/vendor"),
    }


def test_discovers_synthetic_rules_and_flags_new_code_as_drift(spark, data_folder):
    def make_synthetic_trip(i: int):
        is_flat_rate, has_nulls = i % 4 == 0, i % 10 == 1
        return trip(
            i,
            vendorid=3 if i >= 900 else 1,
            ratecodeid=None if has_nulls else 2 if is_flat_rate else 1,
            passenger_count=None if has_nulls else 1,
            fare_amount=Decimal(64 if is_flat_rate else 5 + i % 37),
            total_amount=Decimal(70 + i % 11),
            loaded_at=datetime(2025, 7, 2) + timedelta(days=i // 50),
        )

    rules = collect_rows(
        quality_rule_discovery(
            spark, data_folder(trips=map(make_synthetic_trip, range(1000)))
        )
    )
    status_by_rule = {rule.rule: rule.status for rule in rules}
    assert status_by_rule["fare_amount IS NOT NULL"] == "in_force"
    assert status_by_rule["vendorid IN (1)"] == "drifted"
    assert status_by_rule["ratecodeid IN (1, 2)"] == "proposed"
    assert status_by_rule["fare_amount BETWEEN 5 AND 64"] == "proposed"
    assert status_by_rule["fare_amount <= total_amount"] == "proposed"
    assert (
        status_by_rule[
            "CASE WHEN ratecodeid = 2 THEN fare_amount BETWEEN 64 AND 64 END"
        ]
        == "proposed"
    )
    assert [
        rule.column_name for rule in rules if rule.rule_kind == "null_together"
    ] == ["passenger_count"]
    assert (
        "ratecodeid IS NOT NULL" not in status_by_rule
        and "total_amount <= fare_amount" not in status_by_rule
    )


def test_discovery_handles_edge_cases_and_empty_input(spark, odd_dir, empty_dir):
    assert all(
        rule.past_support >= 0.98
        for rule in collect_rows(quality_rule_discovery(spark, odd_dir))
    )
    assert quality_rule_discovery(spark, empty_dir).isEmpty()


def test_discovery_tolerates_outlier_codes_and_finds_rule_for_rare_code(
    spark, data_folder
):
    def make_synthetic_trip(i: int):
        is_flat_rate = i % 100 == 1
        vendor_id = 1 + i % 2 if i % 100 else 100 + i
        fare = Decimal(64 if is_flat_rate else 5 + i % 37)
        return trip(
            i,
            vendorid=vendor_id,
            ratecodeid=1 + is_flat_rate,
            fare_amount=fare,
            pulocationid=i,
        )

    rules = collect_rows(
        quality_rule_discovery(
            spark, data_folder(trips=map(make_synthetic_trip, range(4000)))
        )
    )
    counts_by_rule = {
        rule.rule: (rule.past_checked, rule.past_violations) for rule in rules
    }
    assert counts_by_rule["vendorid IN (1, 2)"] == (4000, 40)
    assert counts_by_rule[
        "CASE WHEN ratecodeid = 2 THEN fare_amount BETWEEN 64 AND 64 END"
    ] == (40, 0)
    assert ("range", "pulocationid") in {rule[:2] for rule in rules}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "empty_dir"])
def test_stored_rule_violation_counts_match_quality_report_and_discovery(
    spark, request, lake, folder
):
    data_dir = request.getfixturevalue(folder)
    violations = collect_rows(
        enforcement.stored_rules_enforcement(spark, data_dir, lake.root)
    )
    rule_name_expr = "concat_ws(':', rule_kind, column_name, other_column, other_code)"
    discovered_df = lake.read(DISCOVERED_RULES).selectExpr(
        rule_name_expr, "past_violations + recent_violations"
    )
    expected = collect_rows(
        trip_quality_report(spark, data_dir)
        .select("rule_name", "violations")
        .union(discovered_df)
    )
    assert_same_rows(lake.read("reports/rule_violations").drop("origin"), expected)
    assert (
        len({violation[:2] for violation in violations})
        == len(violations)
        == sum(count for _, count in expected)
    )
    rejected_ids = {
        violation.row_no for violation in violations if violation.origin == "dictionary"
    }
    assert all(
        violation.quarantined == (violation.row_no in rejected_ids)
        for violation in violations
    )
    assert_same_rows(
        lake.read("quarantine/trips_by_rule").select("row_no"), zip(rejected_ids)
    )
    assert lake.read("silver/trips_accepted").count() == len(
        read_rows(data_dir, "trips")
    ) - len(rejected_ids)


def test_enforcement_applies_edited_rule_table(spark, data_folder, frame, lake):
    trips = [
        trip(1, passenger_count=9),
        trip(2, passenger_count=None, ratecodeid=None),
        trip(3, fare_amount=None),
    ]
    rules = [
        ("few, seated", "discovered", None, "passenger_count < 7", None),
        ("rate.listed", "dictionary", "ratecodeid", None, "code_lists/rate_code"),
    ]
    lake.replace(enforcement.RULES, frame(enforcement.RULE_COLUMNS, rules))
    data_dir = data_folder(trips=trips, zone_lookup=ZONES, code_lists=CODE_LISTS)
    violations_df = enforcement.stored_rules_enforcement(spark, data_dir, lake.root)
    assert_same_rows(
        violations_df,
        [
            (1, "few, seated", "discovered", False),
            (2, "rate.listed", "dictionary", True),
        ],
    )


@pytest.mark.parametrize(
    "rule",
    [
        (None, "fare >", None),
        (None, "size = 1", None),
        (None, "row_no", None),
        ("row_no", None, "unknown"),
        [None] * 3,
    ],
)
def test_invalid_rule_raises_before_any_write(spark, odd_dir, frame, lake, rule):
    lake.replace(
        enforcement.RULES,
        frame(enforcement.RULE_COLUMNS, [("broken", "dictionary", *rule)]),
    )
    with pytest.raises(enforcement.InvalidRuleError):
        enforcement.stored_rules_enforcement(spark, odd_dir, lake.root)
    assert [path.name for path in Path(lake.root).iterdir()] == ["governed"]
