"""Entity matching model for zone records, trained on steward review verdicts."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, count_if, expr, lit, struct

from stewardry.functions.similarity import edit_similarity
from stewardry.functions.text import normalize
from stewardry.operators.joins import lookup
from stewardry.operators.learning import (
    SEED,
    repartition_deterministically,
    is_held_out,
)
from stewardry.plans.zones.calibration import filter_decided_reviews
from stewardry.plans.zones.similar import SIMILARITY_THRESHOLD
from stewardry.session import run_concurrently
from stewardry.sources.lake import Lake
from stewardry.sources.scratch import materialize_measuring
from stewardry.sources.tables import read_table, read_zones

MATCHER_PATH = "models/zone_matcher"

# Name suffixes that distinguish neighbouring places, e.g. "Quay North" vs "Quay South" or "Dock I" vs "Dock II".
QUALIFIER_PATTERN = r" (north|south|east|west|upper|lower|[ivx]+|[0-9]+)$"


def build_match_records(zones: DataFrame) -> DataFrame:
    """Return locationid and ``record``, a struct of the only fields the matcher may use, normalised."""
    fields = {"name": "zone_name", "borough": "borough", "service": "service_zone"}
    record = struct(*(normalize(source).alias(name) for name, source in fields.items()))
    return zones.select("locationid", record.alias("record"))


def with_features(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Add the ``inputs`` feature array, which is symmetric in (id_a, id_b). Pairs with an unknown id are dropped."""
    for side in "ab":
        pairs = lookup(
            pairs,
            records.withColumnRenamed("record", side),
            {f"id_{side}": "locationid"},
            "inner",
        )

    def name_similarity(template: str) -> Column:
        return coalesce(
            edit_similarity(
                expr(template.format("a.name")), expr(template.format("b.name"))
            ),
            lit(0),
        )

    def field_agreement(template: str) -> Column:
        """Return 1 if the field is equal in both records, -1 if it differs, or 0 if either value is empty."""
        a, b = template.format("a"), template.format("b")
        return expr(
            f"CASE WHEN {a} = '' OR {b} = '' THEN 0 WHEN {a} = {b} THEN 1 ELSE -1 END"
        )

    features = array(
        name_similarity("{}"),
        name_similarity("substring_index({}, ' ', 1)"),
        name_similarity("substring_index({}, ' ', -1)"),
        expr("levenshtein(a.name, b.name)"),
        expr("least(length(a.name), length(b.name))"),
        expr("int(startswith(a.name, b.name) OR startswith(b.name, a.name))"),
        field_agreement(f"regexp_extract({{}}.name, '{QUALIFIER_PATTERN}')"),
        field_agreement("{}.borough"),
        field_agreement("{}.service"),
    )
    return pairs.withColumn("inputs", features.cast("array<double>")).drop("a", "b")


class ZoneMatcher:
    """Random forest regressor trained on 0/1 verdicts, whose prediction is the match probability.

    Without training data, it falls back to matching names that meet the similarity threshold.
    """

    def __init__(self, forest: RandomForestRegressionModel | None):
        self._forest = forest

    @classmethod
    def train(cls, reviews: DataFrame, row_count: int) -> "ZoneMatcher":
        """Train on ``reviews``, which has ``row_count`` rows of review_id, is_match and inputs."""
        if not row_count:
            return cls(None)
        training_data = repartition_deterministically(
            reviews, ["review_id"], row_count
        ).select(
            array_to_vector(col("inputs")).alias("features"),
            col("is_match").cast("double").alias("label"),
        )
        return cls(
            RandomForestRegressor(
                numTrees=20, maxDepth=5, featureSubsetStrategy="0.6", seed=SEED
            ).fit(training_data)
        )

    @classmethod
    def load(cls, lake: Lake) -> "ZoneMatcher":
        return cls(RandomForestRegressionModel.load(lake.path(MATCHER_PATH)))

    def save(self, lake: Lake) -> None:
        if self._forest:
            self._forest.write().overwrite().save(lake.path(MATCHER_PATH))

    def score(self, pairs: DataFrame) -> DataFrame:
        """Score each pair, replacing the ``inputs`` column with the match ``probability``."""
        if self._forest is None:
            is_similar = col("inputs")[0] >= SIMILARITY_THRESHOLD
            return pairs.withColumn("probability", is_similar.cast("double")).drop(
                "inputs"
            )
        scored = self._forest.transform(
            pairs.withColumn("features", array_to_vector(col("inputs")))
        )
        return scored.withColumnRenamed("prediction", "probability").drop(
            "inputs", "features"
        )


def zone_match_model(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Train and save the matcher, score the held-out reviews, and report its precision and recall on them."""
    lake = Lake(spark, lake_root)
    held_out = is_held_out("review_id")
    reviews = filter_decided_reviews(read_table(spark, data_dir, "match_reviews"))
    labelled_pairs = with_features(
        reviews, build_match_records(read_zones(spark, data_dir))
    )
    labelled_pairs, metrics = materialize_measuring(
        labelled_pairs, "reviews", examples=count_if(~held_out)
    )
    matcher = ZoneMatcher.train(labelled_pairs.filter(~held_out), metrics["examples"])

    scored = matcher.score(labelled_pairs.filter(held_out)).withColumn(
        "predicted", expr("probability >= 0.5")
    )
    evaluation = scored.selectExpr(
        "count(*) AS held_out",
        "try_divide(count_if(predicted AND is_match), count_if(predicted)) AS precision",
        "try_divide(count_if(predicted AND is_match), count_if(is_match)) AS recall",
    )
    run_concurrently(
        spark,
        lambda: matcher.save(lake),
        lambda: lake.report("zone_matcher", **evaluation.first().asDict()),
    )
    return scored.select("review_id", "probability", "predicted")
