"""Fuzzy matching of zone names. Matches are not merged, since a place's "North" and "South" zones also match."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from stewardry.functions.text import normalize
from stewardry.operators.fuzzy import (
    edit_distance_pairs,
    likely_ratio_pairs,
    ratio_pairs,
)
from stewardry.operators.graphs import connected_components
from stewardry.operators.joins import lookup, salted_lookup
from stewardry.sources.lake import Lake
from stewardry.sources.scratch import materialize
from stewardry.sources.tables import read_zones

SIMILARITY_THRESHOLD = 0.85
SPELLING_KEY = ["borough", "name"]


def get_distinct_raw_names(zones: DataFrame) -> DataFrame:
    """Return the distinct raw zone names, each with its smallest id."""
    return zones.groupBy(col("zone_name").alias("name")).agg(
        F.min("locationid").alias("id")
    )


def normalize_zone_records(zones: DataFrame) -> DataFrame:
    """Return locationid with the normalised borough and name."""
    return zones.select(
        "locationid",
        normalize("borough").alias("borough"),
        normalize("zone_name").alias("name"),
    )


def spellings(normalized_zones: DataFrame) -> DataFrame:
    """Return the distinct non-empty names in each borough, with their smallest id and record count."""
    named_zones = normalized_zones.filter("name != ''")
    return named_zones.groupBy(*SPELLING_KEY).agg(
        F.min("locationid").alias("id"), count("*").alias("records")
    )


def find_similar_names(
    zones: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return all pairs of similar raw names as name_a, name_b, matched and score (the ratio to three decimals)."""
    pairs = ratio_pairs(get_distinct_raw_names(zones), threshold)
    return pairs.select(
        "name_a", "name_b", "matched", F.round("ratio", 3).alias("score")
    )


def zone_fuzzy_matches(
    spark: SparkSession, data_dir: str, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return all pairs of distinct names whose Ratcliff/Obershelp ratio meets the threshold, earlier name first."""
    return find_similar_names(read_zones(spark, data_dir), threshold)


def approx_fuzzy_matches(
    spark: SparkSession, data_dir: str, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return nearly all ``zone_fuzzy_matches`` pairs, with unrounded scores, when an exact search is too expensive."""
    pairs = likely_ratio_pairs(
        get_distinct_raw_names(read_zones(spark, data_dir)), threshold
    )
    return pairs.selectExpr("name_a", "name_b", "matched", "ratio AS score")


def zone_fuzzy_blocked(
    spark: SparkSession, data_dir: str, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Find likely misspellings: all pairs of normalised names that are close by edit distance, blocked by borough."""
    return edit_distance_pairs(
        spellings(normalize_zone_records(read_zones(spark, data_dir))),
        threshold,
        block="borough",
    )


def zone_review_groups(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Cluster each borough's records into connected components of equal or similar names, for stewards to review.

    The graph is built on distinct spellings, so duplicates add no edges. A record without a name forms its own group.
    """
    normalized_zones = normalize_zone_records(read_zones(spark, data_dir))
    distinct_names = materialize(spellings(normalized_zones), "spellings")
    components = connected_components(
        edit_distance_pairs(distinct_names, threshold, block="borough").select(
            "id_a", "id_b"
        )
    )
    members = lookup(distinct_names, components, {"id": "node"}).withColumn(
        "group_id", coalesce("component", "id")
    )
    group_sizes = members.groupBy("group_id").agg(
        F.sum("records").alias("group_size"), count("*").alias("spellings")
    )
    group_lookup = lookup(
        members.select(*SPELLING_KEY, "group_id"), group_sizes, ["group_id"], "inner"
    )
    groups = salted_lookup(
        normalized_zones, group_lookup, SPELLING_KEY, "locationid", "left"
    ).selectExpr(
        "locationid",
        "coalesce(group_id, locationid) AS group_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(spellings, 1) AS spellings",
    )
    return Lake(spark, lake_root).replace("review/zone_groups", groups)
