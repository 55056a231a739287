"""Zone segmentation by hourly pickup demand."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, count, expr, lit

from stewardry.operators.learning import SEED, repartition_deterministically
from stewardry.sources.scratch import materialize_measuring
from stewardry.sources.tables import PICKUP, read_table


def build_hourly_profiles(trips: DataFrame, min_pickups: int) -> DataFrame:
    """Return pickups, peak_hour and profile (share of trips per hour) for zones with at least ``min_pickups`` trips."""
    hours = trips.selectExpr(
        "pulocationid AS locationid", f"hour({PICKUP}) AS hour"
    ).dropna()
    by_hour = expr(
        "array("
        + ", ".join(f"count_if(hour = {hour})" for hour in range(24))
        + ") AS by_hour"
    )
    zones = hours.groupBy("locationid").agg(count("*").alias("pickups"), by_hour)
    return zones.filter(col("pickups") >= min_pickups).selectExpr(
        "locationid",
        "pickups",
        "int(array_position(by_hour, array_max(by_hour)) - 1) AS peak_hour",
        "transform(by_hour, trips -> trips / pickups) AS profile",
    )


def zone_demand_segments(
    spark: SparkSession, data_dir: str, segments: int = 4, min_pickups: int = 20
) -> DataFrame:
    """Cluster zones with k-means on their hourly pickup profiles. Segments are numbered in order of peak hour."""
    profiles, metrics = materialize_measuring(
        build_hourly_profiles(read_table(spark, data_dir, "trips"), min_pickups),
        "profiles",
        zones=count("*"),
    )
    zones = profiles.withColumn("features", array_to_vector(col("profile")))
    segment = lit(0)
    if metrics["zones"]:
        # Iterate until the centroids stop moving, so every zone is closest to the mean of its own segment.
        # The default block solver fails when there are fewer distinct profiles than segments.
        kmeans = KMeans(
            k=segments, initSteps=3, maxIter=100, tol=1e-9, seed=SEED, solver="row"
        )
        model = kmeans.fit(
            repartition_deterministically(zones, ["locationid"], metrics["zones"])
        )
        centroids = model.clusterCenters()
        cluster_order = sorted(
            range(len(centroids)),
            key=lambda i: (np.argmax(centroids[i]), -centroids[i].max()),
        )
        zones = model.transform(zones)
        segment = array_position(lit(cluster_order), col("prediction")) - 1
    return zones.select(
        "locationid", "pickups", "peak_hour", segment.cast("int").alias("segment")
    )
