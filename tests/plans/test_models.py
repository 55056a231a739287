"""Tests for the ML jobs: holdout accuracy, data leakage, and edge-case or empty input."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from statistics import mean, median, mode

import numpy as np
import pytest

from stewardry.plans.models import demand, fares, forecast, matcher, rates, resolution
from stewardry.plans.zones.calibration import filter_decided_reviews
from stewardry.sources.tables import read_table, read_zones, get_schema_ddl
from tests.comparing import assert_same_rows, collect_rows
from tests.folders import read_report, read_rows
from tests.odd_rows import CODE_LISTS, TRIPS, trip


def reverse_and_modify_holdout_rows(rows: list[tuple], transform) -> list[tuple]:
    """Return the rows in reverse order, applying ``transform`` to holdout rows (ID divisible by 5)."""
    return [
        transform(row) if row[0] is not None and row[0] % 5 == 0 else row
        for row in reversed(rows)
    ]


def test_matcher_is_accurate_and_persisted_without_label_leakage(
    spark, sample_dir, data_folder, lake
):
    reviews = read_rows(sample_dir, "match_reviews")
    labels = {review.review_id: review.is_match for review in reviews}
    predictions = collect_rows(matcher.zone_match_model(spark, sample_dir, lake.root))
    assert (
        len(predictions) >= 50
        and mean(row.predicted == labels[row.review_id] for row in predictions) >= 0.85
    )
    assert read_report(lake, "zone_matcher")["recall"] >= 0.8

    def flip_label_and_swap_ids(review):
        flipped = None if review.is_match is None else not review.is_match
        return review._replace(
            is_match=flipped,
            locationid_a=review.locationid_b,
            locationid_b=review.locationid_a,
        )

    reviews = reverse_and_modify_holdout_rows(reviews, flip_label_and_swap_ids)
    modified_dir = data_folder(
        zone_lookup=read_rows(sample_dir, "zone_lookup"), match_reviews=reviews
    )
    assert_same_rows(matcher.zone_match_model(spark, modified_dir), predictions)

    pairs_df = filter_decided_reviews(
        read_table(spark, sample_dir, "match_reviews")
    ).filter("review_id % 5 = 0")
    pairs_df = matcher.with_features(
        pairs_df, matcher.build_match_records(read_zones(spark, sample_dir))
    )
    rescored_df = (
        matcher.ZoneMatcher.load(lake)
        .score(pairs_df)
        .select("review_id", "probability")
    )
    assert_same_rows(rescored_df, [row[:2] for row in predictions])


def test_rate_code_imputation_beats_mode_baseline_without_label_leakage(
    spark, sample_dir, data_folder
):
    trips, code_lists = read_rows(sample_dir, "trips"), read_rows(
        sample_dir, "code_lists"
    )
    code_by_row_no = {row.row_no: row.ratecodeid for row in trips}
    imputed = collect_rows(rates.ratecode_imputation(spark, sample_dir))
    holdout = [
        (code_by_row_no[row.row_no], row.predicted_code)
        for row in imputed
        if row.held_out
    ]
    mode_code = mode(code for code, _ in holdout)
    assert (
        sum(code != predicted for code, predicted in holdout)
        <= sum(code != mode_code for code, _ in holdout) / 4
    )

    valid_codes = {entry.code for entry in code_lists if entry.code_set == "rate_code"}
    trips = reverse_and_modify_holdout_rows(
        trips,
        lambda row: (
            row._replace(ratecodeid=3) if row.ratecodeid in valid_codes else row
        ),
    )
    assert_same_rows(
        rates.ratecode_imputation(
            spark, data_folder(trips=trips, code_lists=code_lists)
        ),
        imputed,
    )


@pytest.mark.parametrize(
    ("training", "predicted"), [([], None), ([trip(1, ratecodeid=2)], 2)]
)
def test_imputation_with_zero_or_one_class_preserves_original_code(
    spark, data_folder, lake, training, predicted
):
    data_dir = data_folder(
        trips=[*training, trip(2, ratecodeid=99)], code_lists=CODE_LISTS
    )
    rates.ratecode_imputation(spark, data_dir, lake.root)
    assert_same_rows(
        lake.read("silver/imputed_rate_codes"), [(2, 99, False, predicted)]
    )


def test_fare_model_beats_median_baseline_without_label_leakage(
    spark, sample_dir, data_folder, lake
):
    predictions = collect_rows(fares.fare_anomaly_model(spark, sample_dir, lake.root))
    median_fare = median(row.fare_amount for row in predictions if not row.held_out)
    errors = [
        abs(float(row.fare_amount) - row.expected_fare)
        for row in predictions
        if row.held_out
    ]
    assert (
        median(errors)
        <= median(
            abs(row.fare_amount - median_fare) for row in predictions if row.held_out
        )
        / 3
    )
    flagged = [(row.row_no,) for row in predictions if row.suspicious]
    assert 0 < len(flagged) < len(predictions) / 20
    assert_same_rows(lake.read("review/suspicious_fares").select("row_no"), flagged)

    def triple_fare(row):
        return row._replace(
            fare_amount=row.fare_amount and 3 * row.fare_amount, total_amount=None
        )

    modified_dir = data_folder(
        trips=reverse_and_modify_holdout_rows(
            read_rows(sample_dir, "trips"), triple_fare
        )
    )
    rescored_df = fares.fare_anomaly_model(spark, modified_dir).select(
        "row_no", "expected_fare"
    )
    assert_same_rows(
        rescored_df, [(row.row_no, row.expected_fare) for row in predictions]
    )


def test_fare_model_stays_accurate_when_fares_are_scaled_by_1000(
    spark, sample_dir, data_folder
):
    trips = [
        row
        for row in read_rows(sample_dir, "trips")
        if row.fare_amount and abs(row.fare_amount) < 10**5
    ]
    data_dir = data_folder(
        trips=[row._replace(fare_amount=1000 * row.fare_amount) for row in trips]
    )
    predictions = [
        row
        for row in collect_rows(fares.fare_anomaly_model(spark, data_dir))
        if row.held_out
    ]
    median_fare = median(row.fare_amount for row in predictions)
    errors = [abs(float(row.fare_amount) - row.expected_fare) for row in predictions]
    assert (
        median(errors)
        <= median(abs(row.fare_amount - median_fare) for row in predictions) / 10
    )


def test_fare_model_fits_one_tariff_per_rate_code_despite_outliers(
    spark, data_folder, lake
):
    def make_metered_trip(row_no: int):
        code, miles = divmod(row_no, 10)
        return trip(
            row_no,
            ratecodeid=code,
            trip_distance=1.0 + miles,
            fare_amount=Decimal(code + 2 * (1 + miles)),
        )

    outliers = [trip(401, trip_distance=1e300), trip(402, fare_amount=Decimal(10**7))]
    data_dir = data_folder(trips=[*map(make_metered_trip, range(400)), *outliers])
    predictions = collect_rows(fares.fare_anomaly_model(spark, data_dir, lake.root))
    assert lake.read("models/fare_tariffs").count() == 40
    assert sorted(row.row_no for row in predictions if row.suspicious) == [401, 402]
    assert (
        median(
            abs(float(row.fare_amount) - row.expected_fare)
            for row in predictions
            if row.held_out
        )
        < 0.5
    )


def test_forecast_intercept_shrinkage_decreases_with_training_size(spark):
    def fit_intercept(num_examples: int) -> float:
        train_df = spark.range(num_examples).selectExpr(
            *(f"100D AS {name}" for name in forecast.FEATURES), "120D AS actual"
        )
        return forecast.fit_forecast(train_df).intercept

    assert [
        fit_intercept(num_examples) for num_examples in (0, 25, 100, 1900)
    ] == pytest.approx([0, 4, 10, 19])


def test_forecast_beats_last_value_baseline_without_lookahead(
    spark, sample_dir, data_folder
):
    slots = collect_rows(forecast.glucose_forecast(spark, sample_dir))
    labeled = np.array(
        [
            (row.actual, row.forecast, row.glucose)
            for row in slots
            if row.actual is not None
        ]
    ).T
    assert np.linalg.norm(labeled[1] - labeled[0]) <= 0.9 * np.linalg.norm(
        labeled[2] - labeled[0]
    )

    cutoff = datetime(2020, 2, 13, 12)

    def mask_future_timestamp(row):
        return row._replace(timeof=None) if row.timeof and row.timeof >= cutoff else row

    table_names = ("glucose_readings", "foodlog")
    tables = {
        name: reverse_and_modify_holdout_rows(
            read_rows(sample_dir, name), mask_future_timestamp
        )
        for name in table_names
    }
    pre_cutoff_df = forecast.glucose_forecast(spark, data_folder(**tables)).drop(
        "glucose", "actual"
    )
    assert_same_rows(
        pre_cutoff_df,
        [
            (row.patientid, row.slot_start, row.forecast)
            for row in slots
            if row.slot_start < cutoff
        ],
    )


def test_forecast_features_are_independent_of_block_size(frame, monkeypatch):
    times = [datetime(2020, 2, 13) + i * forecast.SLOT_DURATION for i in range(200)]
    readings_df = frame(
        get_schema_ddl("glucose_readings"),
        [(1, t, 90 + i * i % 53) for i, t in enumerate(times) if i % 11],
    )
    food_log_df = frame(
        get_schema_ddl("foodlog"),
        [(1, time, None, None, Decimal("12.3")) for time in times[::17]],
    )
    expected = collect_rows(forecast.build_slot_features(readings_df, food_log_df))
    monkeypatch.setattr(forecast, "_SLOTS_PER_BLOCK", 10)
    assert_same_rows(forecast.build_slot_features(readings_df, food_log_df), expected)


def test_forecast_slots_contain_current_and_30_minute_ahead_mean_readings(
    spark, odd_dir
):
    readings_by_slot = defaultdict(list)
    for patient_id, time, glucose in set(read_rows(odd_dir, "glucose_readings")):
        if None not in (patient_id, time, glucose) and patient_id % 5 == 0:
            readings_by_slot[
                patient_id, time - (time - datetime.min) % forecast.SLOT_DURATION
            ].append(glucose)
    means = {slot: float(mean(readings)) for slot, readings in readings_by_slot.items()}
    expected = [
        (p, start, current, means.get((p, start + timedelta(minutes=30))))
        for (p, start), current in means.items()
    ]

    slots = collect_rows(forecast.glucose_forecast(spark, odd_dir))
    assert_same_rows([row[:4] for row in slots], expected)
    assert all(math.isfinite(row.forecast) for row in slots)


def test_segments_have_low_inertia_and_zones_are_assigned_to_nearest_centroid(
    spark, sample_dir
):
    hourly_pickups = defaultdict(lambda: np.zeros(24))
    for row in read_rows(sample_dir, "trips"):
        if row.pulocationid is not None and row.tpep_pickup_datetime:
            hourly_pickups[row.pulocationid][row.tpep_pickup_datetime.hour] += 1
    zones = collect_rows(demand.zone_demand_segments(spark, sample_dir))
    assert {row[:3] for row in zones} == {
        (zone, n.sum(), n.argmax())
        for zone, n in hourly_pickups.items()
        if n.sum() >= 20
    }

    profiles = np.array([hourly_pickups[row.locationid] / row.pickups for row in zones])
    segments = np.array([row.segment for row in zones])
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).all()
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.6 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


def test_identical_profiles_cluster_together_with_fewer_profiles_than_segments(
    spark, data_folder
):
    hour_by_zone = {1: 17, 2: 8, 3: 17}
    pickups = [
        (zone, datetime(2025, 7, 1, hour)) for zone, hour in hour_by_zone.items()
    ] * 20
    trips = [
        trip(i, pulocationid=zone, tpep_pickup_datetime=time)
        for i, (zone, time) in enumerate(pickups)
    ]
    segments_df = demand.zone_demand_segments(spark, data_folder(trips=trips))
    assert_same_rows(segments_df, [(1, 20, 17, 1), (2, 20, 8, 0), (3, 20, 17, 1)])


def test_edge_case_trips_get_valid_predictions(spark, odd_dir):
    expected_fares = [
        row.expected_fare
        for row in collect_rows(fares.fare_anomaly_model(spark, odd_dir))
    ]
    assert expected_fares and all(0 <= fare < math.inf for fare in expected_fares)
    imputed = collect_rows(rates.ratecode_imputation(spark, odd_dir))
    expected_ids = [
        row.row_no
        for row in TRIPS
        if row.ratecodeid not in (1, 2) or row.row_no % 5 == 0
    ]
    assert Counter(row.row_no for row in imputed) == Counter(expected_ids)
    assert {row.predicted_code for row in imputed} <= {1, 2}


@pytest.mark.parametrize(
    "job",
    [
        matcher.zone_match_model,
        rates.ratecode_imputation,
        fares.fare_anomaly_model,
        forecast.glucose_forecast,
        demand.zone_demand_segments,
        resolution.learned_zone_resolution,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def test_steward_reviews_override_predicted_matches_and_non_matches(frame):
    ids_df = frame("locationid bigint", [(i,) for i in range(1, 10)])
    edges_df = frame("id_a bigint, id_b bigint", [(1, 2), (2, 3)])
    reviews = [(1, 3, False), (3, 4, True), (5, 6, True), (6, 7, True), (5, 7, False)]
    places_df = resolution.resolve_places(
        ids_df, edges_df, frame("id_a bigint, id_b bigint, is_match boolean", reviews)
    )
    assert dict(collect_rows(places_df)) == {
        1: 1,
        2: 1,
        3: 3,
        4: 3,
        5: 5,
        6: 5,
        7: 7,
        8: 8,
        9: 9,
    }


@pytest.mark.parametrize(
    ("first_link", "places"), [(0.9, [1, 1, 3, 3, 3]), (0.7, [1, 2, 2, 2, 2])]
)
def test_rejected_match_removes_weakest_edge_and_keeps_duplicates_clustered(
    frame, first_link, places
):
    scored_pairs = [(1, 2, first_link), (2, 3, 0.8), (3, 4, 1), (3, 5, 1)]
    edges_df = frame("id_a bigint, id_b bigint, probability double", scored_pairs)
    reviews_df = frame("id_a bigint, id_b bigint, is_match boolean", [(1, 3, False)])
    places_df = resolution.resolve_places(
        frame("locationid bigint", zip(range(1, 6))), edges_df, reviews_df
    )
    assert_same_rows(places_df, enumerate(places, start=1))


def test_zone_with_ambiguous_borough_is_queued_for_review_and_not_linked(
    spark, data_folder, lake
):
    zones = [
        (1, "Hills", "Old Mill", None),
        (2, "Harbor", "Old Mill", None),
        (3, None, "Old Mill", None),
    ]
    resolved_df = resolution.learned_zone_resolution(
        spark, data_folder(zone_lookup=zones), lake.root
    )
    assert_same_rows(
        resolved_df.select("locationid", "place_id", "needs_review"),
        [(i, i, True) for i in (1, 2, 3)],
    )
    review_queue_df = lake.read("review/place_pairs").drop("probability")
    assert_same_rows(
        review_queue_df, [(1, 3, "borough_ambiguous"), (2, 3, "borough_ambiguous")]
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_every_record_is_resolved_and_every_review_is_applied_or_queued(
    spark, request, lake, folder
):
    data_dir = request.getfixturevalue(folder)
    records = collect_rows(
        resolution.learned_zone_resolution(spark, data_dir, lake.root)
    )
    assert sorted(row.locationid for row in records) == sorted(
        zone[0] for zone in read_rows(data_dir, "zone_lookup")
    )
    place_by_zone = {row.locationid: row.place_id for row in records}
    assert all(
        place_by_zone[place_id] == place_id <= zone_id
        for zone_id, place_id in place_by_zone.items()
    )
    assert_same_rows(
        lake.read("master/places").select("place_id", "source_count"),
        Counter(place_by_zone.values()).items(),
    )

    reviews = sorted(
        read_rows(data_dir, "match_reviews"),
        key=lambda r: (r.reviewed_at or datetime.min, r.review_id),
    )
    valid_reviews = (
        review
        for review in reviews
        if review.is_match is not None and place_by_zone.keys() >= set(review[1:3])
    )
    queued_pairs = {row[:2] for row in collect_rows(lake.read("review/place_pairs"))}
    for (a, b), is_match in {
        tuple(sorted(review[1:3])): review.is_match for review in valid_reviews
    }.items():
        is_same_place = place_by_zone[a] == place_by_zone[b]
        assert (
            (is_same_place or (a, b) in queued_pairs)
            if is_match
            else (a == b or not is_same_place)
        )


def test_resolved_places_agree_with_holdout_reviews(spark, sample_dir, data_folder):
    zones = read_rows(sample_dir, "zone_lookup")
    zone_ids = {zone.locationid for zone in zones}
    reviews = [
        r
        for r in read_rows(sample_dir, "match_reviews")
        if r.is_match is not None and zone_ids >= set(r[1:3])
    ]
    holdout = [
        review
        for review in reviews
        if (review.locationid_a + review.locationid_b) % 3 == 0
    ]
    data_dir = data_folder(
        zone_lookup=zones,
        match_reviews=[review for review in reviews if review not in holdout],
    )
    place_by_zone = {
        row.locationid: row.place_id
        for row in collect_rows(resolution.learned_zone_resolution(spark, data_dir))
    }
    assert (
        mean(
            (place_by_zone[r.locationid_a] == place_by_zone[r.locationid_b])
            == r.is_match
            for r in holdout
        )
        >= 0.9
    )
