"""Row-level data quality rules: flag, report and quarantine invalid rows in a single pass."""

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from stewardry.functions.text import concat_true_names
from stewardry.operators.joins import BROADCAST_ROWS, is_broadcastable, with_exists_flag
from stewardry.sources.scratch import materialize_measuring

FAILED_RULES = "failed_rules"


@dataclass(frozen=True, eq=False)
class QualityRule:
    """A named validation condition on a set of columns. A null in any of them violates the rule.

    A single-column rule can also require the value to be present in ``allowed`` or absent from ``forbidden``.
    Each must be a single-column DataFrame without duplicates.
    """

    name: str
    columns: Sequence[str]
    condition: Column | None = None
    allowed: DataFrame | None = None
    forbidden: DataFrame | None = None

    @property
    def flag(self) -> str:
        return "_passes_" + re.sub(
            "[^a-z0-9_]", lambda match: f"_{ord(match[0])}_", self.name
        )

    @property
    def lacks_value(self) -> Column:
        return reduce(or_, (col(name).isNull() for name in self.columns), lit(False))


def optimize_rules_for(
    rows: DataFrame, rules: Sequence[QualityRule]
) -> list[QualityRule]:
    """Return rules that are equivalent on ``rows``, or any subset of it, and avoid a shuffle where possible.

    When an ``allowed`` table is too large to broadcast, scan only the checked columns to find the distinct values
    missing from it. There are usually few, in which case they are broadcast as ``forbidden`` values instead.
    """
    rules_by_table = defaultdict(list)
    for rule in rules:
        if rule.allowed is not None and rule.forbidden is None:
            rules_by_table[rule.allowed].append(rule)

    optimized = {rule: rule for rule in rules}
    for allowed, table_rules in rules_by_table.items():
        if is_broadcastable(allowed):
            continue
        observed = rows.select(
            explode(array(*(rule.columns[0] for rule in table_rules))).alias("value")
        ).distinct()
        unknown = observed.dropna().join(allowed.toDF("value"), "value", "left_anti")
        unknown, metrics = materialize_measuring(
            unknown, "unknown-values", values=count("*")
        )
        if metrics["values"] <= BROADCAST_ROWS:
            optimized |= {
                rule: replace(rule, allowed=None, forbidden=broadcast(unknown))
                for rule in table_rules
            }
    return list(optimized.values())


def _with_rule_flags(rows: DataFrame, rules: Sequence[QualityRule]) -> DataFrame:
    flags = {}
    for rule in rules:
        is_valid = ~rule.lacks_value
        if rule.condition is not None:
            is_valid &= rule.condition & rule.condition.isNotNull()
        if rule.allowed is not None:
            rows = with_exists_flag(
                rows, rule.columns[0], rule.allowed, f"{rule.flag}_allowed"
            )
            is_valid &= col(f"{rule.flag}_allowed")
        if rule.forbidden is not None:
            rows = with_exists_flag(
                rows, rule.columns[0], rule.forbidden, f"{rule.flag}_forbidden"
            )
            is_valid &= ~col(f"{rule.flag}_forbidden")
        flags[rule.flag] = is_valid
    return rows.withColumns(flags)


def precompute_rule_flags(
    rows: DataFrame, rules: Sequence[QualityRule]
) -> tuple[DataFrame, list[QualityRule]]:
    """Return the rows with one flag column per rule, and rules that read only those flags.

    This avoids repeating the lookups once the rows are materialized.
    """
    flagged = _with_rule_flags(rows, rules).select(
        *rows.columns, *(rule.flag for rule in rules)
    )
    return flagged, [QualityRule(rule.name, [], col(rule.flag)) for rule in rules]


def with_failed_rules(rows: DataFrame, rules: Sequence[QualityRule]) -> DataFrame:
    """Add failed_rules: the comma-separated names of the rules a row fails, in rule order, or '' if none."""
    failed = concat_true_names({rule.name: ~col(rule.flag) for rule in rules})
    return _with_rule_flags(rows, rules).select(
        *rows.columns, failed.alias(FAILED_RULES)
    )


def with_failed_rules_array(
    rows: DataFrame, rules: Sequence[QualityRule], column: str
) -> DataFrame:
    """Add the names of the failed rules as an array column. Unlike failed_rules, this is safe for any rule name."""
    names = array(*(when(~col(rule.flag), lit(rule.name)) for rule in rules)).cast(
        "array<string>"
    )
    return _with_rule_flags(rows, rules).select(
        *rows.columns, array_compact(names).alias(column)
    )


def filter_valid_rows(rows: DataFrame, rules: Sequence[QualityRule]) -> DataFrame:
    """Return the rows that pass every rule. Simple predicates are pushed down to the scan."""
    return (
        _with_rule_flags(rows, rules)
        .filter(reduce(and_, (col(rule.flag) for rule in rules)))
        .select(*rows.columns)
    )


def filter_invalid_rows(rows: DataFrame, rules: Sequence[QualityRule]) -> DataFrame:
    """Return the rows that fail at least one rule, with a failed_rules column."""
    return with_failed_rules(rows, rules).filter(col(FAILED_RULES) != "")


def rule_report(rows: DataFrame, rules: Sequence[QualityRule]) -> DataFrame:
    """Return one row per rule: rule_name, checked, violations, null_violations (caused by a null) and passed."""
    rule_metrics = (
        struct(
            lit(rule.name).alias("rule_name"),
            count("*").alias("checked"),
            count_if(~col(rule.flag)).alias("violations"),
            count_if(rule.lacks_value).alias("null_violations"),
        )
        for rule in rules
    )
    report = (
        _with_rule_flags(rows, rules)
        .agg(array(*rule_metrics).alias("rules"))
        .select(inline("rules"))
    )
    return report.withColumn("passed", col("violations") == 0)
