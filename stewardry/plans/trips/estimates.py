"""Approximate trip aggregates and samples whose state stays bounded regardless of trip volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_union,
    lit,
    percentile_approx,
    pmod,
    to_date,
    try_divide,
    xxhash64,
)

from stewardry.functions.numbers import sum_counts
from stewardry.operators.joins import salted_lookup
from stewardry.operators.ranking import stratified_sample
from stewardry.plans.trips.flows import ROUTE_KEY, get_zone_boroughs
from stewardry.sources.lake import Lake
from stewardry.sources.scratch import materialize_measuring
from stewardry.sources.tables import PICKUP, read_table, read_zones

# A sketch of 2^14 registers takes at most 16 kB and has a standard error of 0.8%.
SKETCH_BITS = 14

FARE_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# The relative rank error of a reported quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def daily_sketches(trips: DataFrame) -> DataFrame:
    """Return trip_count and mergeable HyperLogLog sketches of zones and routes for each pickup date."""
    pickup_sketch, dropoff_sketch = (
        hll_sketch_agg(column, SKETCH_BITS) for column in ROUTE_KEY
    )
    return (
        trips.dropna(subset=[PICKUP, *ROUTE_KEY])
        .groupBy(to_date(PICKUP).alias("pickup_date"))
        .agg(
            count("*").alias("trip_count"),
            hll_union(pickup_sketch, dropoff_sketch).alias("zones"),
            hll_sketch_agg(xxhash64(*ROUTE_KEY), SKETCH_BITS).alias("routes"),
        )
    )


def estimate_cardinalities(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into distinct count estimates per day, per month and overall."""
    aggregations = [
        sum_counts("trip_count").alias("trip_count"),
        expr("hll_sketch_estimate(hll_union_agg(zones)) AS zone_estimate"),
        expr("hll_sketch_estimate(hll_union_agg(routes)) AS route_estimate"),
    ]
    periods = sketches.selectExpr(
        "*",
        "stack(2, 'day', pickup_date, 'month', trunc(pickup_date, 'month')) AS (grain, period_start)",
    )
    overall = sketches.agg(*aggregations).withColumn("grain", lit("all"))
    return (
        periods.groupBy("grain", "period_start")
        .agg(*aggregations)
        .unionByName(overall, allowMissingColumns=True)
    )


def approx_trip_cardinalities(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate distinct zones and routes per day, per month and overall."""
    sketches = daily_sketches(read_table(spark, data_dir, "trips"))
    return estimate_cardinalities(
        Lake(spark, lake_root).replace("gold/daily_sketches", sketches)
    )


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of fares per pickup borough, as a basis for outlier thresholds."""
    fares = read_table(spark, data_dir, "trips").filter("fare_amount >= 0")
    boroughs = get_zone_boroughs(read_zones(spark, data_dir)).withColumnRenamed(
        "locationid", "pulocationid"
    )
    borough_fares = salted_lookup(fares, boroughs, ["pulocationid"], "row_no", "inner")
    quantiles = percentile_approx(
        "fare_amount", list(FARE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    summary = borough_fares.groupBy("borough").agg(
        count("*").alias("trip_count"), quantiles.alias("quantiles")
    )
    quantile_columns = (
        col("quantiles")[i].alias(name) for i, name in enumerate(FARE_QUANTILES)
    )
    return summary.select("borough", "trip_count", *quantile_columns)


def approx_frequent_routes(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Return the routes with at least ``min_share`` of all trips, without counting the long tail of rare routes.

    A first pass counts trips in a fixed number of hash buckets. A bucket's count is an upper bound for each of its
    routes, and at most 1 / min_share buckets can reach the threshold, so a second pass counts only their routes.
    """
    num_buckets = round(16 / min_share)
    routes = read_table(spark, data_dir, "trips").select(*ROUTE_KEY).dropna()
    routes = routes.withColumn("bucket", pmod(xxhash64(*ROUTE_KEY), lit(num_buckets)))
    bucket_counts, metrics = materialize_measuring(
        routes.groupBy("bucket").count(), "buckets", trips=sum_counts("count")
    )
    total = lit(metrics["trips"]).cast("bigint")
    is_frequent = try_divide("count", total) >= min_share
    candidates = routes.join(
        broadcast(bucket_counts.filter(is_frequent)), "bucket", "left_semi"
    )
    frequent_routes = candidates.groupBy(*ROUTE_KEY).count().filter(is_frequent)
    return frequent_routes.select(
        *ROUTE_KEY, col("count").alias("trip_estimate"), total.alias("total_trips")
    )


def trip_audit_sample(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 1
) -> DataFrame:
    """Return a reproducible stratified sample of ``size`` trips per vendor and payment type, with sampling weights."""
    trips = read_table(spark, data_dir, "trips").select(
        "row_no", "vendorid", "payment_type", "fare_amount"
    )
    return stratified_sample(trips, ["vendorid", "payment_type"], "row_no", size, seed)
