"""Entity resolution of zone records into places using the trained matcher, constrained by steward verdicts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr, lit

from stewardry.operators.fuzzy import edit_distance_pairs
from stewardry.operators.graphs import constrained_components
from stewardry.operators.joins import lookup, salted_lookup, with_exists_flag
from stewardry.operators.survivorship import merge_records
from stewardry.plans.models.matcher import (
    ZoneMatcher,
    build_match_records,
    with_features,
)
from stewardry.plans.zones.calibration import (
    PAIR_KEY,
    filter_decided_reviews,
    get_latest_verdicts,
)
from stewardry.plans.zones.golden import ZONE_SURVIVORSHIP_RULES
from stewardry.plans.zones.similar import (
    SPELLING_KEY,
    normalize_zone_records,
    spellings,
)
from stewardry.session import run_concurrently
from stewardry.sources.lake import Lake
from stewardry.sources.scratch import materialize, materialize_measuring
from stewardry.sources.tables import ZONE_TEXT_COLUMNS, read_table, read_zones

# Lower than the threshold of the similar-name reports because it only selects candidates for the matcher to score.
CANDIDATE_SIMILARITY = 0.75

# Minimum match probabilities for steward review and for automatic linking, respectively.
DOUBTFUL_FROM, LINKED_FROM = 0.3, 0.7

# Edge weight for steward-confirmed links, higher than any probability.
_CONFIRMED_LINK_SCORE = 2.0


def find_borough_completions(names: DataFrame) -> DataFrame:
    """Pair each name that has no borough with the same name in each borough, flagging multiple matches ``ambiguous``.

    A name has at most one spelling without a borough, so the pair count is bounded by the number of spellings.
    """
    name_stats = names.groupBy("name").agg(
        expr("max(id) FILTER (WHERE borough = '') AS bare"), count("*").alias("uses")
    )
    pairs = lookup(
        names.filter("borough != ''"), name_stats.dropna(), ["name"], "inner"
    )
    return pairs.selectExpr(
        "least(id, bare) AS id_a", "greatest(id, bare) AS id_b", "uses > 2 AS ambiguous"
    )


def find_candidate_pairs(names: DataFrame) -> DataFrame:
    """Return the spelling pairs to score: similar names within a borough, and equal names where one has no borough."""
    similar_pairs = edit_distance_pairs(names, CANDIDATE_SIMILARITY, block="borough")
    return similar_pairs.select(*PAIR_KEY).union(
        find_borough_completions(names).select(*PAIR_KEY)
    )


def _with_pair_groups(pairs: DataFrame, groups: DataFrame, column: str) -> DataFrame:
    """Add ``<column>_a`` and ``<column>_b`` from a table of (locationid, column)."""
    for side in "ab":
        side_groups = groups.select("locationid", col(column).alias(f"{column}_{side}"))
        pairs = lookup(pairs, side_groups, {f"id_{side}": "locationid"}, "inner")
    return pairs


def resolve_places(ids: DataFrame, links: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return (locationid, place_id) for all ``ids``, clustered using proposed ``links`` and one verdict per pair.

    Pairs rejected by stewards are cannot-link constraints: the weakest link on the path between the two is removed.
    A confirmed link is removed only when verdicts conflict, since a false merge is worse than a missed one. Links
    without a ``probability`` column have equal weight. place_id is the smallest id in the cluster.
    """
    reviewed_pairs = verdicts.filter("id_a != id_b")
    proposed_links = links.select(
        *PAIR_KEY, "probability" if "probability" in links.columns else lit(1.0)
    )
    confirmed_links = reviewed_pairs.filter("is_match").select(
        *PAIR_KEY, lit(_CONFIRMED_LINK_SCORE)
    )
    components = constrained_components(
        proposed_links.union(confirmed_links),
        reviewed_pairs.filter("NOT is_match").select(*PAIR_KEY),
    )
    assignments = lookup(ids, components, {"locationid": "node"})
    return assignments.select(
        "locationid", coalesce("component", "locationid").alias("place_id")
    )


def build_review_queue(
    scored: DataFrame, verdicts: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Return the pairs that need steward review, each with a reason."""
    pairs = _with_pair_groups(
        scored.join(verdicts.select(*PAIR_KEY, "is_match"), PAIR_KEY, "full"),
        crosswalk,
        "place_id",
    )
    reason = f"""
        CASE
            WHEN place_id_a = place_id_b THEN NULL
            WHEN is_match THEN 'verdicts_contradict'
            WHEN ambiguous AND is_match IS NULL THEN 'borough_ambiguous'
            WHEN probability >= {LINKED_FROM} THEN 'verdict_against_matcher'
            WHEN is_match IS NULL AND probability >= {DOUBTFUL_FROM} THEN 'matcher_in_doubt'
        END
    """
    return pairs.selectExpr(*PAIR_KEY, "probability", f"{reason} AS reason").dropna(
        subset="reason"
    )


def learned_zone_resolution(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Resolve all zone records into places, and write the crosswalk, golden records and review queue.

    Records with the same spelling are linked to the first one, and only distinct spellings are scored. The latest
    verdict per pair applies. Returns one row per record with its place_id, golden fields and needs_review flag.
    """
    lake = Lake(spark, lake_root)
    zones = read_zones(spark, data_dir)
    records = build_match_records(zones)
    normalized = normalize_zone_records(zones)
    reviews = with_features(
        filter_decided_reviews(read_table(spark, data_dir, "match_reviews")), records
    )
    (reviews, metrics), names = run_concurrently(
        spark,
        lambda: materialize_measuring(reviews, "reviews", examples=count("*")),
        lambda: materialize(spellings(normalized), "spellings"),
    )
    matcher, candidates, verdicts = run_concurrently(
        spark,
        lambda: ZoneMatcher.train(reviews, metrics["examples"]),
        lambda: materialize(
            with_features(find_candidate_pairs(names), records), "candidates"
        ),
        lambda: materialize(get_latest_verdicts(reviews.drop("inputs")), "verdicts"),
    )
    duplicates = salted_lookup(
        normalized, names, SPELLING_KEY, "locationid", "inner"
    ).filter("id != locationid")
    scored = matcher.score(candidates).union(
        duplicates.selectExpr("id", "locationid", "1D")
    )
    scored = materialize(
        scored.join(find_borough_completions(names), PAIR_KEY, "left").fillna(
            {"ambiguous": False}
        ),
        "scored",
    )

    # A name shared by several boroughs would transitively merge distinct places, so only a steward may link it.
    links = scored.filter((col("probability") >= LINKED_FROM) & ~col("ambiguous"))
    crosswalk = lake.replace(
        "master/place_crosswalk",
        resolve_places(zones.select("locationid"), links, verdicts),
    )
    rules = {field: ZONE_SURVIVORSHIP_RULES[field] for field in ZONE_TEXT_COLUMNS}
    merged = merge_records(
        zones.join(crosswalk, "locationid"), ["place_id"], rules, "locationid"
    )
    golden_records, review_queue = run_concurrently(
        spark,
        lambda: lake.replace("master/places", merged),
        lambda: lake.replace(
            "review/place_pairs", build_review_queue(scored, verdicts, crosswalk)
        ),
    )
    queued_ids = review_queue.selectExpr(
        "explode(array(id_a, id_b)) AS locationid"
    ).distinct()
    resolved = salted_lookup(
        crosswalk, golden_records, ["place_id"], "locationid", "inner"
    )
    return with_exists_flag(resolved, "locationid", queued_ids, "needs_review")
