"""Metrics for choosing a match rule and a survivorship policy, based on steward reviews and the change feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    length,
    lit,
    struct,
    try_divide,
    when,
)

from stewardry.functions.similarity import edit_similarity, matched_characters
from stewardry.functions.text import normalize
from stewardry.operators.dedup import keep_last
from stewardry.operators.joins import lookup
from stewardry.operators.survivorship import SurvivorshipRule, aggregate_field_values
from stewardry.plans.zones.golden import unpivot_field_updates
from stewardry.sources.tables import read_table, read_zones

PAIR_KEY = ["id_a", "id_b"]


def filter_decided_reviews(reviews: DataFrame) -> DataFrame:
    """Return the reviews that have a verdict and both ids, ordering each pair so that id_a <= id_b."""
    return reviews.dropna(
        subset=["is_match", "locationid_a", "locationid_b"]
    ).selectExpr(
        "review_id",
        "least(locationid_a, locationid_b) AS id_a",
        "greatest(locationid_a, locationid_b) AS id_b",
        "is_match",
        "reviewed_at",
    )


def get_latest_verdicts(decided_reviews: DataFrame) -> DataFrame:
    """Return the latest verdict for each pair."""
    return keep_last(decided_reviews, PAIR_KEY, ["reviewed_at", "review_id"])


def match_rule_evaluation(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[float] = (0.7, 0.75, 0.8, 0.85, 0.9, 0.95, 1.0),
) -> DataFrame:
    """Compute precision and recall per similarity measure and threshold against the latest steward verdicts.

    'ratio' is the measure used by ``zone_fuzzy_matches`` and compares raw names. 'edit' is the measure used by
    ``zone_fuzzy_blocked`` and compares normalised names within a borough; at a threshold of 1 it is equivalent to
    comparing match keys. A record without a name scores 0.
    """
    zone_struct = struct(
        coalesce("zone_name", lit("")).alias("written"),
        normalize("zone_name").alias("name"),
        normalize("borough").alias("borough"),
    )
    pairs = get_latest_verdicts(
        filter_decided_reviews(read_table(spark, data_dir, "match_reviews"))
    )
    for side in "ab":
        zones = read_zones(spark, data_dir).select(
            "locationid", zone_struct.alias(side)
        )
        pairs = lookup(pairs, zones, {f"id_{side}": "locationid"}, "inner")

    a, b = col("a"), col("b")
    ratio_score = try_divide(
        2 * matched_characters(a.written, b.written),
        length(a.written) + length(b.written),
    )
    edit_score = when(a.borough == b.borough, edit_similarity(a["name"], b["name"]))
    scores = pairs.select(
        "is_match", ratio_score.alias("ratio"), edit_score.alias("edit")
    ).fillna(0.0)
    evaluations = scores.unpivot("is_match", ["ratio", "edit"], "measure", "score")
    evaluations = evaluations.withColumn(
        "threshold", explode(lit([float(threshold) for threshold in thresholds]))
    )
    counts = evaluations.groupBy("measure", "threshold").agg(
        count("*").alias("reviewed"),
        count_if("is_match").alias("matches"),
        expr("count_if(score >= threshold) AS proposed"),
        expr("count_if(score >= threshold AND is_match) AS confirmed"),
    )
    return counts.withColumns(
        {
            "precision": try_divide("confirmed", "proposed"),
            "recall": try_divide("confirmed", "matches"),
        }
    )


def source_system_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each source system populates each field and how often it agrees with the majority value.

    Agreement only counts contested fields, where a zone's upserts contain conflicting values.
    """
    field_key = ["locationid", "field"]
    field_updates = unpivot_field_updates(
        read_table(spark, data_dir, "zone_updates"), "source_system"
    )
    value_stats = aggregate_field_values(
        field_updates, field_key, ["value"], "update_id"
    )
    majority_values = value_stats.groupBy(*field_key).agg(
        when(
            count("value") > 1, SurvivorshipRule.MOST_FREQUENT.winner("value")["value"]
        ).alias("majority")
    )
    matches_majority = col("value") == col("majority")
    return (
        lookup(field_updates, majority_values.dropna(subset="majority"), field_key)
        .groupBy("source_system", col("field").alias("field_name"))
        .agg(
            count("*").alias("statements"),
            count("value").alias("filled"),
            count(matches_majority).alias("contested"),
            avg(matches_majority.cast("int")).alias("agreement"),
        )
    )
