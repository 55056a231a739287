"""Validate approximate aggregates, samples and centrality scores against exact results."""

from collections import Counter, defaultdict
from statistics import mean

import pytest

from stewardry.plans.trips import estimates, flows
from tests import brute_force
from tests.comparing import collect_rows
from tests.folders import read_rows


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_cardinalities_are_within_five_percent(spark, data_dir):
    routes = defaultdict(list, {("all", None): []})
    for trip in read_rows(data_dir, "trips"):
        if None not in (
            trip.tpep_pickup_datetime,
            trip.pulocationid,
            trip.dolocationid,
        ):
            day = trip.tpep_pickup_datetime.date()
            for period in (("day", day), ("month", day.replace(day=1)), ("all", None)):
                routes[period].append((trip.pulocationid, trip.dolocationid))

    actual = collect_rows(estimates.approx_trip_cardinalities(spark, data_dir))
    assert Counter(row[:2] for row in actual) == Counter(routes.keys())
    for row in actual:
        period_routes = routes[row[:2]]
        assert row.trip_count == len(period_routes)
        assert row.route_estimate == pytest.approx(
            len(set(period_routes)), rel=0.05, abs=2
        )
        assert row.zone_estimate == pytest.approx(
            len({zone for route in period_routes for zone in route}), rel=0.05, abs=2
        )


def test_fare_quantiles_are_observed_values_within_half_percent_rank_error(
    spark, data_dir
):
    boroughs = {
        zone.locationid: brute_force.normalized(zone.borough)
        for zone in read_rows(data_dir, "zone_lookup")
    }
    fares = defaultdict(list)
    for trip in read_rows(data_dir, "trips"):
        if (
            trip.pulocationid in boroughs
            and trip.fare_amount is not None
            and trip.fare_amount >= 0
        ):
            fares[boroughs[trip.pulocationid]].append(trip.fare_amount)

    actual = collect_rows(estimates.approx_fare_quantiles(spark, data_dir))
    assert {row.borough: row.trip_count for row in actual} == {
        borough: len(amounts) for borough, amounts in fares.items()
    }
    for borough, count, *quantiles in actual:
        for probability, quantile in zip(estimates.FARE_QUANTILES.values(), quantiles):
            assert quantile in fares[borough]
            assert (
                sum(fare < quantile for fare in fares[borough])
                <= (probability + 0.005) * count + 1
            )
            assert (
                sum(fare <= quantile for fare in fares[borough])
                >= (probability - 0.005) * count - 1
            )


def test_audit_sample_is_uniform_within_each_stratum(spark, data_dir):
    strata = defaultdict(list)
    samples = defaultdict(list)
    for trip in sorted(read_rows(data_dir, "trips")):
        strata[trip.vendorid, trip.payment_type].append(trip.row_no)
    for row in collect_rows(estimates.trip_audit_sample(spark, data_dir)):
        samples[row.vendorid, row.payment_type].append(row)

    for stratum, population in strata.items():
        positions = {population.index(row.row_no) for row in samples[stratum]}
        assert len(positions) == len(samples[stratum]) == min(100, len(population))
        assert sum(row.weight for row in samples[stratum]) == pytest.approx(
            len(population)
        )
        assert len(positions) < 100 or 0.35 <= mean(positions) / len(population) <= 0.65


def test_centrality_is_within_a_tenth_of_a_percent_of_the_fixed_point(spark, data_dir):
    routes = [
        (trip.pulocationid, trip.dolocationid) for trip in read_rows(data_dir, "trips")
    ]
    routes = [route for route in routes if None not in route]
    actual = collect_rows(flows.zone_flow_centrality(spark, data_dir))
    expected = brute_force.page_rank(Counter(routes)) if routes else {}
    assert {row.locationid: row.score for row in actual} == pytest.approx(
        expected, rel=0.001
    )
    assert Counter({row.locationid: row.departures for row in actual}) == Counter(
        origin for origin, _ in routes
    )
    assert Counter({row.locationid: row.arrivals for row in actual}) == Counter(
        destination for _, destination in routes
    )
