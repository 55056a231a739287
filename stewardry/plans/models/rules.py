"""Discovery of candidate data quality rules for the data dictionary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide, when

from stewardry.operators.discovery import (
    infer_candidate_rules,
    evaluate_candidate_rules,
)
from stewardry.operators.joins import lookup
from stewardry.plans.governance.dictionary import dictionary_entries
from stewardry.plans.trips.quality import VALIDATED_COLUMNS
from stewardry.sources.lake import Lake
from stewardry.sources.tables import DROPOFF, PICKUP, read_table

# Constraints already implied by the data dictionary's six rules.
_ENFORCED_RULES = [
    *(f"{name} IS NOT NULL" for name in VALIDATED_COLUMNS),
    f"{PICKUP} <= {DROPOFF}",
]

DISCOVERED_RULES = "review/discovered_rules"

_LOAD_DAY = "unix_date(to_date(loaded_at))"


def quality_rule_discovery(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    min_support: float = 0.98,
    train_fraction: float = 0.75,
) -> DataFrame:
    """Infer quality rules from earlier trip loads, validate them on later loads, and write the results.

    Returns each rule with at least ``min_support`` in the earlier loads, as SQL, with its metrics. status is
    'in_force' (already in the dictionary), 'proposed' (also holds in later loads), 'drifted' (no longer holds) or
    'untested' (applies to no later trip). documented and has_steward indicate whether the column has a dictionary
    entry and a steward to contact.
    """
    trips = read_table(spark, data_dir, "trips").drop("row_no")
    (cutoff_day,) = trips.selectExpr(
        f"percentile_disc({train_fraction}) WITHIN GROUP (ORDER BY {_LOAD_DAY})"
    ).first()
    is_recent = f"{_LOAD_DAY} > {cutoff_day or 0}"
    candidates = infer_candidate_rules(trips.filter(f"NOT {is_recent}"), trips.columns)

    evaluated = evaluate_candidate_rules(trips, candidates, is_recent).withColumns(
        {
            f"{period}_support": 1
            - try_divide(f"{period}_violations", f"{period}_checked")
            for period in ("past", "recent")
        }
    )
    status = (
        when(col("rule").isin(_ENFORCED_RULES), "in_force")
        .when(col("recent_support") >= min_support, "proposed")
        .when(col("recent_support").isNotNull(), "drifted")
        .otherwise("untested")
    )
    entries = dictionary_entries(read_table(spark, data_dir, "data_dictionary")).select(
        "column_name", "has_steward"
    )
    rules = evaluated.filter(col("past_support") >= min_support).withColumn(
        "status", status
    )
    rules = lookup(rules, entries, ["column_name"]).withColumns(
        {
            "documented": col("has_steward").isNotNull(),
            "has_steward": col("has_steward").eqNullSafe(True),
        }
    )
    return Lake(spark, lake_root).replace(DISCOVERED_RULES, rules)
