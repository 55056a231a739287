"""Field-level survivorship rules for merging each group of records into a golden record.

Records are first aggregated to one row per group and value, so a group with millions of duplicates costs no more
than its distinct values. ``merge_records`` does this only for ``MOST_FREQUENT`` fields. ``aggregate_field_values``
does it for all fields, producing the value statistics that an audit trail needs.
"""

from collections.abc import Mapping, Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    grouping,
    length,
    lit,
    sort_array,
    struct,
    when,
)

from stewardry.operators.joins import lookup


class SurvivorshipRule(StrEnum):
    """A strategy for choosing among non-null values. Ties go to the value that was seen first."""

    MINIMUM = "MINIMUM"
    MAXIMUM = "MAXIMUM"
    MOST_COMPLETE = "MOST_COMPLETE"
    MOST_FREQUENT = "MOST_FREQUENT"
    MOST_RECENT = "MOST_RECENT"
    FIRST = "FIRST"
    LAST = "LAST"

    def ballot(self, field: str) -> Column:
        """Build a sortable (rank, source, value) candidate from a value statistics row, or null for a null value."""
        value = col(field)
        rank = {
            SurvivorshipRule.MINIMUM: value,
            SurvivorshipRule.MAXIMUM: value,
            SurvivorshipRule.MOST_COMPLETE: -length(value.cast("string")),
            SurvivorshipRule.MOST_FREQUENT: -col("occurrences"),
            SurvivorshipRule.MOST_RECENT: col("latest"),
            SurvivorshipRule.FIRST: col("first_seen"),
            SurvivorshipRule.LAST: col("last_seen"),
        }[self]
        candidate = struct(
            rank.alias("rank"), col("first_seen").alias("source"), value.alias("value")
        )
        return when(value.isNotNull(), candidate)

    def best(self, candidates: Column | str) -> Column:
        """Return an aggregate that selects the top-ranked candidate. It can be reapplied to partial results."""
        return (
            F.max(candidates)
            if self
            in (
                SurvivorshipRule.MAXIMUM,
                SurvivorshipRule.MOST_RECENT,
                SurvivorshipRule.LAST,
            )
            else F.min(candidates)
        )

    def winner(self, field: str) -> Column:
        """Aggregate value statistics into the surviving ``value`` and its ``source``, or null if there is no value."""
        return self.best(self.ballot(field))


SurvivorshipRules = Mapping[str, SurvivorshipRule | str]


def merge_records(
    records: DataFrame,
    keys: Sequence[str],
    rules: SurvivorshipRules,
    order_col: str,
    recency: str | None = None,
) -> DataFrame:
    """Merge each group into one golden record with the keys, each field's surviving value and source_count.

    ``order_col`` is a unique id that defines the record order. ``recency`` is the timestamp column for
    ``MOST_RECENT``, with nulls treated as oldest. It defaults to ``order_col``.
    """
    rules = {field: SurvivorshipRule(rule) for field, rule in rules.items()}
    mode_fields = [
        field for field, rule in rules.items() if rule is SurvivorshipRule.MOST_FREQUENT
    ]
    latest = struct(
        col(recency or order_col).alias("recency"), col(order_col).alias("order")
    )
    df = records.withColumns(
        {"first_seen": col(order_col), "last_seen": col(order_col), "latest": latest}
    )
    partial_aggs = df.groupingSets(
        [[*keys, field] for field in mode_fields] or [keys], *keys, *mode_fields
    ).agg(
        count("*").alias("occurrences"),
        F.min("first_seen").alias("first_seen"),
        (grouping(mode_fields[0]) == 0 if mode_fields else lit(True)).alias("_counts"),
        *(
            rule.winner(field).alias(field)
            for field, rule in rules.items()
            if field not in mode_fields
        ),
    )
    winners = {
        field: rule.winner(field) if field in mode_fields else rule.best(field)
        for field, rule in rules.items()
    }
    return partial_aggs.groupBy(*keys).agg(
        *(winner["value"].alias(field) for field, winner in winners.items()),
        F.sum(when(col("_counts"), col("occurrences"))).alias("source_count"),
    )


def aggregate_field_values(
    records: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    order_col: str,
    recency: str | None = None,
) -> DataFrame:
    """Compute value statistics (occurrences, first_seen, last_seen and latest) per group, field and value.

    Each field keeps its own column and type, and is null in the rows of the other fields. See ``merge_records``
    for ``order_col`` and ``recency``.
    """
    df = records.select(
        *keys,
        *fields,
        col(order_col).alias("_order"),
        col(recency or order_col).alias("_recency"),
    )
    field_name = coalesce(*(when(grouping(field) == 0, lit(field)) for field in fields))
    latest = F.max(struct("_recency", "_order")) if recency else F.max("_order")
    return df.groupingSets([[*keys, field] for field in fields], *keys, *fields).agg(
        field_name.alias("field_name"),
        count("*").alias("occurrences"),
        F.min("_order").alias("first_seen"),
        F.max("_order").alias("last_seen"),
        latest.alias("latest"),
    )


def _source_count(rules: SurvivorshipRules) -> Column:
    """Count a group's source records from its value statistics. Any one field's occurrences sum to that count."""
    return F.sum(
        when(col("field_name") == next(iter(rules)), col("occurrences"))
    ).alias("source_count")


def golden_records(
    stats: DataFrame, keys: Sequence[str], rules: SurvivorshipRules
) -> DataFrame:
    """Build the same result as ``merge_records`` from precomputed ``aggregate_field_values`` output."""
    survivors = (
        SurvivorshipRule(rule).winner(field)["value"].alias(field)
        for field, rule in rules.items()
    )
    return stats.groupBy(*keys).agg(*survivors, _source_count(rules))


def value_lineage(
    stats: DataFrame, golden: DataFrame, keys: Sequence[str], rules: SurvivorshipRules
) -> DataFrame:
    """Return one row per candidate value of each merged group: its rule, first source, occurrences and chosen flag.

    Rows in this form of the audit trail stay small regardless of group size.
    """
    merged = golden.filter(col("source_count") > 1).select(
        *keys, struct(*rules).alias("_golden")
    )
    rule_names = create_map(
        *(lit(str(text)) for entry in rules.items() for text in entry)
    )
    return (
        lookup(stats, merged, keys, "inner")
        .select(
            *keys,
            "field_name",
            rule_names[col("field_name")].alias("rule_name"),
            coalesce(*(col(field).cast("string") for field in rules)).alias("value"),
            col("first_seen").alias("source_id"),
            "occurrences",
            coalesce(*(col(field) == col("_golden")[field] for field in rules)).alias(
                "chosen"
            ),
        )
        .dropna(subset="value")
    )


def nested_lineage(
    stats: DataFrame, keys: Sequence[str], rules: SurvivorshipRules
) -> DataFrame:
    """Return one row per merged group, whose ``lineage`` holds each field's value, rule, source_id and alternatives.

    The alternatives are all distinct values in first-seen order, so row size grows with the group's cardinality.
    Use ``value_lineage`` when they may not fit in one row.
    """

    def build_field_lineage(field: str, rule: SurvivorshipRule) -> Column:
        winner, value = rule.winner(field), col(field)
        alternatives = collect_list(
            when(value.isNotNull(), struct("first_seen", value.alias("value")))
        )
        return struct(
            winner["value"].alias("value"),
            lit(rule.value).alias("rule"),
            winner["source"].alias("source_id"),
            sort_array(alternatives)["value"].alias("alternatives"),
        ).alias(field)

    lineage = struct(
        *(
            build_field_lineage(field, SurvivorshipRule(rule))
            for field, rule in rules.items()
        )
    )
    return (
        stats.groupBy(*keys)
        .agg(_source_count(rules), lineage.alias("lineage"))
        .filter(col("source_count") > 1)
    )
