"""Trip validation against a stored rule table that data stewards can edit without code changes.

A rule has a rule_name, an origin and a SQL condition, which is false on a violation and null where the rule does not
apply. It may also require the values of its column_name to exist in a named ``reference``. Trips that violate a rule
with origin 'dictionary' are quarantined; all other rules only warn.
"""

from collections import Counter
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, explode, expr, lit

from stewardry.operators.quality import (
    QualityRule,
    optimize_rules_for,
    with_failed_rules_array,
)
from stewardry.plans.models.rules import quality_rule_discovery
from stewardry.plans.trips.codes import CODE_COLUMNS
from stewardry.plans.trips.quality import get_allowed_codes
from stewardry.session import run_concurrently
from stewardry.sources.lake import Lake
from stewardry.sources.tables import DROPOFF, PICKUP, read_table, create_small_dataframe

RULES = "governed/trip_rules"
RULE_COLUMNS = "rule_name string, origin string, column_name string, condition string, reference string"
ENFORCED_ORIGIN = "dictionary"

# The six data dictionary rules, as (name, column, condition, reference).
_DICTIONARY_RULES = (
    ("vendor_valid", "vendorid", None, "code_lists/vendor"),
    ("pickup_zone_exists", "pulocationid", None, "zone_lookup"),
    ("dropoff_zone_exists", "dolocationid", None, "zone_lookup"),
    ("pickup_time_valid", PICKUP, f"{PICKUP} IS NOT NULL", None),
    ("dropoff_after_pickup", DROPOFF, f"({DROPOFF} > {PICKUP}) IS TRUE", None),
    ("fare_non_negative", "fare_amount", "(fare_amount >= 0) IS TRUE", None),
)


class InvalidRuleError(ValueError):
    """Raised when a stored rule is malformed or refers to an unknown column or reference."""


def _compile_rule(
    rule: Row, trips: DataFrame, references: Mapping[str, DataFrame]
) -> QualityRule:
    if not (rule.rule_name and rule.origin and (rule.condition or rule.reference)):
        raise InvalidRuleError(
            f"a rule needs a name, an origin, and a condition or reference: {rule.asDict()}"
        )
    if rule.reference and (rule.reference not in references or not rule.column_name):
        raise InvalidRuleError(
            f"{rule.rule_name} must name a column and one of the references {sorted(references)}"
        )
    condition = expr(rule.condition or "true")
    try:
        trips.filter(condition).select(rule.column_name or "*")
    except AnalysisException as error:
        raise InvalidRuleError(
            f"{rule.rule_name} cannot be applied: {error}"
        ) from error
    columns = [rule.column_name] if rule.reference else []
    return QualityRule(
        rule.rule_name,
        columns,
        ~condition.eqNullSafe(False),
        references.get(rule.reference),
    )


def enforce_rules(
    trips: DataFrame, rules: DataFrame, references: Mapping[str, DataFrame], lake: Lake
) -> DataFrame:
    """Validate trips against a rule table and return (row_no, rule_name, origin, quarantined) for each violation.

    ``references`` maps names to single-column DataFrames of distinct IDs. Quarantined and accepted trips are written
    to separate tables, both with a broken_rules column, along with a report of violation counts per rule. If any
    rule is invalid, ``InvalidRuleError`` is raised before anything is written.
    """
    rule_rows = rules.orderBy("rule_name").collect()
    if duplicate_names := [
        name
        for name, count in Counter(rule.rule_name for rule in rule_rows).items()
        if count > 1
    ]:
        raise InvalidRuleError(f"several rules are called {duplicate_names}")
    compiled_rules = optimize_rules_for(
        trips, [_compile_rule(rule, trips, references) for rule in rule_rows]
    )
    rule_origins = create_small_dataframe(
        lake.spark,
        [(r.rule_name, r.origin) for r in rule_rows],
        "rule_name string, origin string",
    )
    enforced_rule_names = lit(
        [rule.rule_name for rule in rule_rows if rule.origin == ENFORCED_ORIGIN]
    ).cast("array<string>")

    checked_trips = with_failed_rules_array(trips, compiled_rules, "broken_rules")
    is_quarantined = arrays_overlap("broken_rules", enforced_rule_names)
    quarantined_trips, accepted_trips = run_concurrently(
        lake.spark,
        lambda: lake.replace(
            "quarantine/trips_by_rule", checked_trips.filter(is_quarantined)
        ),
        lambda: lake.replace(
            "silver/trips_accepted", checked_trips.filter(~is_quarantined)
        ),
    )
    violations = quarantined_trips.union(accepted_trips).select(
        "row_no",
        explode("broken_rules").alias("rule_name"),
        is_quarantined.alias("quarantined"),
    )
    violation_counts = violations.groupBy("rule_name").agg(
        F.count("*").alias("violations")
    )
    lake.replace(
        "reports/rule_violations",
        rule_origins.join(violation_counts, "rule_name", "left").fillna(0),
    )
    return violations.join(rule_origins, "rule_name").select(
        "row_no", "rule_name", "origin", "quarantined"
    )


def _build_initial_rules(lake: Lake, data_dir: str) -> DataFrame:
    """Combine the dictionary rules with all discovered rules, naming the latter by kind, columns and code."""
    dictionary_rules = create_small_dataframe(
        lake.spark,
        [(name, ENFORCED_ORIGIN, *rest) for name, *rest in _DICTIONARY_RULES],
        RULE_COLUMNS,
    )
    name = "concat_ws(':', rule_kind, column_name, other_column, other_code)"
    discovered_rules = quality_rule_discovery(lake.spark, data_dir, lake.root)
    return dictionary_rules.union(
        discovered_rules.selectExpr(name, "'discovered'", "column_name", "rule", "NULL")
    )


def stored_rules_enforcement(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    rule_table: str = RULES,
) -> DataFrame:
    """Apply the lake's rule table, quarantine trips that fail an enforced rule, and return all violations.

    If the rule table does not exist, it is seeded with the dictionary rules and the discovered rules.
    """
    lake = Lake(spark, lake_root)
    code_lists = read_table(spark, data_dir, "code_lists")
    if not lake.table(rule_table).latest():
        lake.replace(rule_table, _build_initial_rules(lake, data_dir))
    references = {
        f"code_lists/{name}": get_allowed_codes(code_lists, name)
        for name in CODE_COLUMNS
    }
    references["zone_lookup"] = read_table(spark, data_dir, "zone_lookup").select(
        "locationid"
    )
    return enforce_rules(
        read_table(spark, data_dir, "trips"), lake.read(rule_table), references, lake
    )
