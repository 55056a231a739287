"""Hand-computed test cases covering each job's tie-breaking, null handling and boundary conditions."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from stewardry.plans.glucose import patients, series
from stewardry.plans.governance import layout
from stewardry.plans.trips import codes, corrections, flows, quality
from stewardry.plans.zones import calibration, deliveries, feed, golden
from tests.comparing import assert_same_rows
from tests.odd_rows import CODE_LISTS, TICK, trip, update

QUAY = (1, "Harbor", "Quay", "Port")
MILL = (2, "Hills", "Mill", None)


def july(day: int) -> datetime:
    return datetime(2025, 7, day)


def at(minute: int) -> datetime:
    """Return the timestamp at the given minute offset from midnight on 2020-02-13."""
    return datetime(2020, 2, 13) + timedelta(minutes=minute)


def test_zone_history_has_one_period_per_change_and_gap_after_delete(
    spark, data_folder
):
    updates = [
        update(
            1,
            1,
            borough="Harbor",
            zone_name="Quay",
            service_zone="Port",
            updated_at=july(1),
        ),
        update(2, 1, zone_name="Overruled at the same instant", updated_at=july(2)),
        *[update(3, 1, borough="N/A", zone_name="New Quay", updated_at=july(2))] * 2,
        update(4, 1, "delete", updated_at=july(3)),
        update(5, 1, zone_name="New Quay", updated_at=july(4)),
        update(6, 2, zone_name="Without a time"),
        update(7, 2, "UPSERT", updated_at=july(1)),
        update(8, 3, "merge", updated_at=july(1)),
    ]
    assert_same_rows(
        feed.zone_history(
            spark, data_folder(zone_lookup=[QUAY, MILL], zone_updates=updates)
        ),
        [
            (*QUAY, None, july(2)),
            (1, None, "New Quay", None, july(2), july(3)),
            (1, None, "New Quay", None, july(4), None),
            (*MILL, None, None),
        ],
    )


def test_as_of_join_uses_latest_update_at_or_before_pickup(spark, data_folder):
    updates = [
        update(2, 1, zone_name="Later id", updated_at=july(2)),
        update(1, 1, zone_name="Earlier id", updated_at=july(2)),
        update(3, 1, "merge", updated_at=july(3)),
    ]
    pickups = [
        (1, july(2) - TICK),
        (1, july(2)),
        (1, july(3)),
        (1, None),
        (None, july(2)),
        (9, july(2)),
    ]
    trips = [
        trip(i, pulocationid=zone, tpep_pickup_datetime=time)
        for i, (zone, time) in enumerate(pickups)
    ]
    assert_same_rows(
        feed.trips_zone_as_of(
            spark, data_folder(trips=trips, zone_lookup=[QUAY], zone_updates=updates)
        ),
        [
            (0, "original", "Harbor", "Quay"),
            (1, "updated", None, "Later id"),
            (2, "retired", None, None),
        ]
        + [(row_no, "unknown", None, None) for row_no in (3, 4, 5)],
    )


def test_resolves_merge_chains_detects_cycles_and_remaps_trips(spark, data_folder):
    merges = [
        (3, 4, july(2)),
        (3, 9, None),
        (4, 9, july(1)),
        (4, 1, july(1)),
        (5, 5, None),
        (6, 5, None),
        (7, 8, None),
    ]
    updates = [
        update(i, a, "merge", merged_into=b, updated_at=time)
        for i, (a, b, time) in enumerate(merges)
    ]
    trips = [
        trip(i, pulocationid=a, dolocationid=b)
        for i, (a, b) in enumerate([(3, 2), (6, None), (7, 99)])
    ]
    data_dir = data_folder(
        zone_lookup=[QUAY, MILL],
        zone_updates=[*updates, update(9, 2, "merge")],
        trips=trips,
    )
    assert_same_rows(
        feed.zone_successor_resolution(spark, data_dir),
        [(3, 1, 2, False, True), (4, 1, 1, False, True), (7, 8, 1, False, False)]
        + [(zone, None, None, True, False) for zone in (5, 6)],
    )
    assert_same_rows(
        feed.trips_final_zone_remap(spark, data_dir),
        [
            (0, 1, 2, "merged", "unchanged", False),
            (1, None, None, "looping", "missing", True),
            (2, 8, 99, "merged", "unchanged", True),
        ],
    )


def test_meal_window_spans_thirty_minutes_before_to_two_hours_after(spark, data_folder):
    foods = [(1, at(0), "bread", None, Decimal(20))] * 2
    foods += [(1, at(0), "jam", None, Decimal(5)), (2, at(0), *[None] * 3)]
    readings = [
        (1, at(-30), 90),
        (1, at(-30), 95),
        (1, at(-5), None),
        *[(1, at(40), 150)] * 2,
        (1, at(120), 150),
    ]
    readings += [(1, at(120) + TICK, 300), (2, at(-30) - TICK, 80)]
    assert_same_rows(
        series.meal_glucose_response(
            spark, data_folder(foodlog=foods, glucose_readings=readings)
        ),
        [
            (1, at(0), 25, 95, 2, 150, at(40), 55),
            (2, at(0), None, None, 0, None, None, None),
        ],
    )


def test_episode_min_duration_and_max_gap_are_fifteen_minutes(spark, data_folder):
    by_patient = {
        1: [(-5, 69), (-5, 69), (0, None), (10, 50), (26, 50)],
        2: [(0, 181), (5, 100), (5, 200), (15, 190), (20, 180), (25, 300), (39, 300)],
        3: [(0, 60), (10, 70), (20, 60)],
    }
    readings = [
        (patient, at(minute), value)
        for patient, samples in by_patient.items()
        for minute, value in samples
    ]
    assert_same_rows(
        series.glucose_excursion_episodes(
            spark, data_folder(glucose_readings=readings)
        ),
        [(1, at(-5), at(10), "low", 2, 50), (2, at(0), at(15), "high", 3, 200)],
    )


def test_reversals_match_originals_one_to_one_in_order(spark, data_folder):
    fares = {1: -10, 5: 10, 10**12: -10, 10**15: 10, 10**18: -10, 7: -3, 8: 0}
    trips = [
        trip(row_no, vendorid=None, fare_amount=Decimal(fare))
        for row_no, fare in fares.items()
    ]
    assert_same_rows(
        corrections.fare_reversal_matching(
            spark, data_folder(trips=[*trips, trip(9, fare_amount=Decimal(3))])
        ),
        [(1, -10, 5), (10**12, -10, 10**15), (10**18, -10, None), (7, -3, None)],
    )


def test_drift_compares_only_consecutive_calendar_weeks(spark, data_folder):
    vendors = [
        (july(7), 1),
        (july(14) - TICK, 1),
        *[(july(14), code) for code in (1, 2, 2, None)],
        (july(28), 2),
    ]
    trips = [
        trip(i, loaded_at=time, vendorid=code) for i, (time, code) in enumerate(vendors)
    ]
    assert_same_rows(
        codes.trip_code_drift(spark, data_folder(trips=trips))
        .filter("column_name = 'vendorid'")
        .drop("column_name"),
        [
            (date(2025, 7, 7), 2, None, 1),
            (date(2025, 7, 14), 4, 0.75, 1),
            (date(2025, 7, 28), 1, None, 0),
        ],
    )


def test_vendor_alert_requires_five_invalid_trips_and_over_twice_baseline_rate(
    spark, data_folder
):
    daily_counts = {1: (5, 20), 8: (5, 10), 16: (0, 1), 17: (4, 40), 18: (5, 5)}
    fares = [
        (day, -1 if i < invalid else 1)
        for day, (invalid, total) in daily_counts.items()
        for i in range(total)
    ]
    trips = [
        trip(i, loaded_at=july(day), fare_amount=Decimal(fare))
        for i, (day, fare) in enumerate(fares)
    ]
    data_dir = data_folder(trips=trips, zone_lookup=[QUAY, MILL], code_lists=CODE_LISTS)
    assert_same_rows(
        quality.vendor_quality_scorecard(spark, data_dir),
        [
            (1, date(2025, 7, 1), 20, 5, 0.25, None, False),
            (1, date(2025, 7, 8), 10, 5, 0.5, 0.25, False),
            (1, date(2025, 7, 16), 1, 0, 0.0, None, False),
            (1, date(2025, 7, 17), 40, 4, 0.1, 0.0, False),
            (1, date(2025, 7, 18), 5, 5, 1.0, 4 / 41, True),
        ],
    )


def test_flow_matrix_aggregates_by_borough_with_origin_and_destination_totals(
    spark, data_folder
):
    trips = [trip(1), trip(2), trip(3, pulocationid=3), trip(4, pulocationid=404)]
    data_dir = data_folder(
        trips=trips,
        zone_lookup=[QUAY, MILL, (3, "HARBOR!", "Pier", None)],
        code_lists=CODE_LISTS,
    )
    expected = [
        (origin, destination, 2, 20)
        for origin in ("harbor", None)
        for destination in ("hills", None)
    ]
    assert_same_rows(flows.borough_flow_matrix(spark, data_dir), expected)


def test_lineage_traces_each_candidate_value_to_its_first_record(spark, data_folder):
    zones = [QUAY, MILL, (5, "HARBOR", "Quay.", "Ring"), (6, "Harbor", "Quay", "Ring")]
    assert_same_rows(
        golden.zone_value_lineage(spark, data_folder(zone_lookup=zones)).drop(
            "match_key"
        ),
        [
            *(("locationid", "MINIMUM", str(i), i, 1, i == 1) for i in (1, 5, 6)),
            ("borough", "MOST_COMPLETE", "Harbor", 1, 2, True),
            ("borough", "MOST_COMPLETE", "HARBOR", 5, 1, False),
            ("zone_name", "MOST_COMPLETE", "Quay", 1, 2, False),
            ("zone_name", "MOST_COMPLETE", "Quay.", 5, 1, True),
            ("service_zone", "MOST_FREQUENT", "Port", 1, 1, False),
            ("service_zone", "MOST_FREQUENT", "Ring", 5, 2, True),
        ],
    )


def test_each_delivered_line_has_exactly_one_change_type(spark, data_folder):
    texts = [
        "header",
        "1,Harbor,Quay,Port",
        "2,Hills,Mill,N/A",
        "1,HARBOR,Quay.,Port",
        "2,Hills,Mill,Ring",
        "3,,,",
        "",
    ]
    lines = [
        (line_no, "a.csv", line_no, text) for line_no, text in enumerate(texts, start=1)
    ]
    changes = deliveries.zone_delivery_changes(
        spark, data_folder(zone_lookup=[QUAY, MILL], zone_csv_lines=lines)
    )
    assert changes.columns[2:] == [
        "rejected",
        "new_id",
        "unchanged",
        "respelled",
        "changed",
    ]
    assert_same_rows(changes, [("a.csv", 6, 1, 1, 2, 1, 1)])


def test_source_agreement_scores_only_conflicting_fields(spark, data_folder):
    records = [
        ("desk", 1, "A"),
        ("field", 1, "B"),
        ("field", 1, None),
        ("field", 2, "C"),
        (None, 2, "C"),
    ]
    updates = [
        update(i, zone, zone_name=name, source_system=system)
        for i, (system, zone, name) in enumerate(records)
    ]
    scores = calibration.source_system_agreement(
        spark, data_folder(zone_updates=updates + updates[1:2])
    )
    assert_same_rows(
        scores.filter("field_name = 'zone_name'").drop("field_name"),
        [("desk", 1, 1, 1, 1.0), ("field", 3, 2, 1, 0.0), (None, 1, 1, 0, None)],
    )


def test_layout_audit_classifies_folders_as_ok_empty_missing_or_unexpected(
    spark, data_folder
):
    sizes = {"a/full/x": 9, "a/full/deep/y": 10, "a/bare/": 0, "b/z": 1, "loose": 20}
    data_dir = data_folder(
        lake_objects=[(key, size, july(1 + size), None) for key, size in sizes.items()]
    )
    assert_same_rows(
        layout.lake_layout_audit(
            spark, data_dir, tables=["a/full", "a/bare", "a/gone"], small_below=10
        ),
        [
            ("a/full", "ok", 2, 19, 1, july(11)),
            ("a/bare", "empty", 0, 0, 0, None),
            ("a/gone", "missing", 0, 0, 0, None),
            ("b", "unexpected", 1, 1, 1, july(2)),
            ("", "unexpected", 1, 20, 0, july(21)),
        ],
    )


def test_day_profile_counts_duplicate_patients_once(spark, data_folder):
    demographics = [
        (1, "MALE"),
        (1, "male "),
        (1, None),
        (2, "MALE"),
        (2, "FEMALE"),
        (3, ""),
        (None, "MALE"),
    ]
    readings = [(1, at(minute), 100 + minute) for minute in (0, 0, 10, 20, 59)] + [
        (2, at(60), 80),
        (4, at(0), 50),
    ]
    data_dir = data_folder(demography=demographics, glucose_readings=readings)
    expected_patients = [(1, "male", False, 3), (2, None, True, 2), (3, None, False, 1)]
    assert_same_rows(
        patients.patient_golden_records(spark, data_dir), expected_patients
    )
    expected_profile = [
        ("male", 0, 4, 100, 100, 110, 120, 159),
        (None, 1, 1, 80, 80, 80, 80, 80),
    ]
    assert_same_rows(patients.gender_day_profile(spark, data_dir), expected_profile)
