"""Origin-destination analysis of trips: borough flows, top pickup zones and zone centrality."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, rank

from stewardry.functions.numbers import sum_counts, money_total
from stewardry.functions.text import normalize
from stewardry.operators.graphs import page_rank
from stewardry.operators.joins import lookup
from stewardry.plans.trips.quality import read_cleaned_trips
from stewardry.plans.zones.golden import with_match_key
from stewardry.sources.tables import read_table, read_zones

ROUTE_KEY = ["pulocationid", "dolocationid"]


def get_zone_boroughs(zones: DataFrame, output_column: str = "borough") -> DataFrame:
    """Return each locationid with its normalised borough, or '' if the borough is missing."""
    return zones.select("locationid", normalize("borough").alias(output_column))


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cleaned trips and fares by borough pair. A null origin or destination marks that dimension's total."""
    zones = read_zones(spark, data_dir)
    trips = read_cleaned_trips(spark, data_dir)
    # Pre-aggregate to one row per route so that high-volume zones do not skew the joins.
    routes = trips.groupBy(*ROUTE_KEY).agg(
        count("*").alias("trips"), F.sum("fare_amount").alias("fares")
    )
    for join_key, borough_column in zip(ROUTE_KEY, ("origin", "destination")):
        routes = lookup(
            routes,
            get_zone_boroughs(zones, borough_column),
            {join_key: "locationid"},
            "inner",
        )
    flows = routes.groupBy("origin", "destination").agg(
        F.sum("trips").alias("trips"), F.sum("fares").alias("fares")
    )
    # cube() returns no rows for empty input. A placeholder row keeps the grand total; the filter drops its other cells.
    placeholder = spark.range(1, numPartitions=1).selectExpr(
        "'' AS origin", "'' AS destination"
    )
    return (
        flows.unionByName(placeholder, allowMissingColumns=True)
        .cube("origin", "destination")
        .agg(
            sum_counts("trips").alias("trip_count"),
            money_total("fares").alias("fare_total"),
        )
        .filter("trip_count > 0 OR origin IS NULL AND destination IS NULL")
    )


def top_zones_per_borough(
    spark: SparkSession, data_dir: str, top: int = 3
) -> DataFrame:
    """Return the top golden zones by pickups in each borough, including ties, with their share of its pickups."""
    pickup_counts = (
        read_table(spark, data_dir, "trips")
        .groupBy(col("pulocationid").alias("locationid"))
        .count()
    )
    records = with_match_key(read_zones(spark, data_dir)).withColumn(
        "borough", normalize("borough")
    )
    records = records.join(pickup_counts, "locationid", "left")
    zones = records.groupBy("borough", "match_key").agg(
        F.min("locationid").alias("locationid"), F.sum("count").alias("pickups")
    )
    # Spark applies the rank limit within each task before the shuffle, so large boroughs do not cause skew.
    zone_rank = rank().over(Window.partitionBy("borough").orderBy(desc("pickups")))
    ranked = zones.dropna(subset="pickups").withColumn("zone_rank", zone_rank)
    totals = records.groupBy("borough").agg(F.sum("count").alias("all_pickups"))
    return lookup(
        ranked.filter(col("zone_rank") <= top), totals, ["borough"], "inner"
    ).selectExpr(
        "locationid",
        "borough",
        "pickups",
        "bigint(zone_rank) AS zone_rank",
        "pickups / all_pickups AS borough_share",
    )


def zone_flow_centrality(
    spark: SparkSession, data_dir: str, damping: float = 0.85
) -> DataFrame:
    """Compute each zone id's PageRank in the trip graph, to within 0.1%, to find the most important master records."""
    routes = (
        read_table(spark, data_dir, "trips")
        .dropna(subset=ROUTE_KEY)
        .groupBy(*ROUTE_KEY)
        .count()
    )
    ranks = page_rank(routes.toDF("source", "target", "weight"), damping)
    return ranks.toDF("locationid", "departures", "arrivals", "score")
