"""Infer candidate data quality rules by profiling a table, and evaluate them against its rows."""

from collections.abc import Iterator, Sequence
from decimal import ROUND_CEILING, ROUND_FLOOR, Context
from itertools import combinations, permutations
from sys import float_info
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    create_map,
    expr,
    get,
    lit,
    struct,
)
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
)

from stewardry.functions.numbers import is_finite, signed_log_bucket
from stewardry.functions.text import is_in_sql, sql_literal
from stewardry.operators.ranking import histogram_quantiles

# Values with a lower frequency are treated as errors, and ranges exclude about this fraction from each tail.
RARE_THRESHOLD = 0.005

# A column is treated as a categorical code if its frequent values cover at least this fraction of its non-null rows.
MIN_CODE_COVERAGE = 0.9

# A code value gets its own range rule if that range is narrower than this fraction of the measure's overall range.
NARROW_RANGE_RATIO = 0.1

# Ranges are estimated from log-scale histograms whose bins are about 2% wide.
_STEPS_PER_DOUBLING = 32


class CandidateRule(NamedTuple):
    """A rule expressed as a SQL predicate: true if satisfied, false if violated, and null if not applicable."""

    rule_kind: str
    column_name: str
    rule: str
    other_column: str | None = None
    other_code: str | None = None


def infer_candidate_rules(df: DataFrame, columns: Sequence[str]) -> list[CandidateRule]:
    """Infer rules from bounded-size summaries: column profiles, frequent code values and typical ranges."""
    dtypes = {name: df.schema[name].dataType for name in columns}
    discrete_cols = [
        name
        for name, dtype in dtypes.items()
        if isinstance(dtype, (IntegralType, StringType))
    ]
    row_count, non_null_counts = df.agg(
        count("*"), struct(*(count(name).alias(name) for name in columns))
    ).first()
    if not row_count:
        return []

    code_values = _frequent_codes(
        df, {name: non_null_counts[name] for name in discrete_cols}
    )
    measures = [
        name
        for name, dtype in dtypes.items()
        if isinstance(dtype, NumericType) and name not in code_values
    ]
    return [
        *_null_rules(
            {name: row_count - non_null_counts[name] for name in columns}, row_count
        ),
        *_order_rules(dtypes),
        *(
            CandidateRule("codes", code, is_in_sql(code, values))
            for code, values in code_values.items()
        ),
        *(
            _range_rules(_typical_ranges(df, code_values, measures), code_values)
            if measures
            else ()
        ),
    ]


def _null_rules(null_counts: dict[str, int], row_count: int) -> Iterator[CandidateRule]:
    for name in null_counts:
        yield CandidateRule("not_null", name, f"{name} IS NOT NULL")
    for a, b in combinations(null_counts, 2):
        min_nulls, max_nulls = sorted((null_counts[a], null_counts[b]))
        if min_nulls > max(RARE_THRESHOLD * row_count, 0.9 * max_nulls):
            rule_sql = _conditional_rule_sql(
                f"{a} IS NULL OR {b} IS NULL", f"{a} IS NULL AND {b} IS NULL"
            )
            yield CandidateRule("null_together", a, rule_sql, b)


def _order_rules(dtypes: dict[str, DataType]) -> Iterator[CandidateRule]:
    comparable_cols = [
        name
        for name, dtype in dtypes.items()
        if isinstance(dtype, (DecimalType, TimestampNTZType))
    ]
    return (
        CandidateRule("order", a, f"{a} <= {b}", b)
        for a, b in permutations(comparable_cols, 2)
        if dtypes[a] == dtypes[b]
    )


def _frequent_codes(
    df: DataFrame, non_null_counts: dict[str, int]
) -> dict[str, list[int | str]]:
    """Return the frequent values of each categorical column, at most 1 / ``RARE_THRESHOLD`` per column."""
    if not non_null_counts:
        return {}
    unpivoted_df = df.unpivot(
        [], [col(name).cast("string") for name in non_null_counts], "code", "value"
    ).dropna()
    share = (
        col("count")
        / create_map(
            *(lit(part) for entry in non_null_counts.items() for part in entry)
        )[col("code")]
    )
    frequent_df = (
        unpivoted_df.groupBy("code", "value")
        .count()
        .withColumn("share", share)
        .filter(col("share") >= RARE_THRESHOLD)
    )
    coverage_df = frequent_df.groupBy("code").agg(
        collect_list("value"), F.sum("share").alias("covered")
    )
    code_values = dict(
        coverage_df.filter(col("covered") >= MIN_CODE_COVERAGE)
        .drop("covered")
        .collect()
    )
    is_string = {
        name: isinstance(df.schema[name].dataType, StringType) for name in code_values
    }
    return {
        name: [value if is_string[name] else int(value) for value in code_values[name]]
        for name in sorted(code_values)
    }


def _typical_ranges(
    df: DataFrame, code_values: dict[str, list[int | str]], measures: Sequence[str]
) -> list[Row]:
    """Compute each measure's low and high bounds in one pass, overall (code is null) and per frequent code value."""
    double_cols = [col(name).cast("double").alias(name) for name in measures]
    df = df.withColumns(
        {
            name: expr(_conditional_rule_sql(is_in_sql(name, values), name))
            for name, values in code_values.items()
        }
    )
    unpivoted_df = df.unpivot(
        list(code_values), double_cols, "_measure", "_number"
    ).filter(is_finite(col("_number")))
    bins_df = unpivoted_df.groupBy(
        *code_values,
        "_measure",
        signed_log_bucket(col("_number"), _STEPS_PER_DOUBLING).alias("_step"),
    ).agg(
        count("*").alias("_rows"),
        F.min("_number").alias("_low"),
        F.max("_number").alias("_high"),
    )
    grouping_exprs = [
        "string(NULL), string(NULL)",
        *(f"'{name}', string({name})" for name in code_values),
    ]
    stacked_df = bins_df.selectExpr(
        f"stack({len(grouping_exprs)}, {', '.join(grouping_exprs)}) AS (code, value)",
        *bins_df.drop(*code_values).columns,
    )
    histograms_df = stacked_df.groupBy(
        "code", "value", col("_measure").alias("measure"), "_step"
    ).agg(
        F.sum("_rows").alias("count"),
        struct(F.min("_low").alias("low"), F.max("_high").alias("high")).alias("span"),
    )
    quantiles_df = histogram_quantiles(
        histograms_df,
        ["code", "value", "measure"],
        "span",
        {"first": RARE_THRESHOLD, "last": 1 - RARE_THRESHOLD},
    )
    return quantiles_df.select(
        "code", "value", "measure", "first.low", "last.high"
    ).collect()


def _range_rules(
    ranges: list[Row], code_values: dict[str, list[int | str]]
) -> Iterator[CandidateRule]:
    overall_ranges = {row.measure: row for row in ranges if row.code is None}
    typed_values = {
        (code, str(v)): v for code, values in code_values.items() for v in values
    }
    for row in ranges:
        range_sql = _between_sql(row.measure, row.low, row.high)
        overall = overall_ranges[row.measure]
        if row is overall:
            yield CandidateRule("range", row.measure, range_sql)
        elif (
            row.code,
            row.value,
        ) in typed_values and row.high - row.low < NARROW_RANGE_RATIO * (
            overall.high - overall.low
        ):
            condition_sql = (
                f"{row.code} = {sql_literal(typed_values[row.code, row.value])}"
            )
            yield CandidateRule(
                "dependency",
                row.measure,
                _conditional_rule_sql(condition_sql, range_sql),
                row.code,
                row.value,
            )


def evaluate_candidate_rules(
    df: DataFrame, candidates: Sequence[CandidateRule], recent_predicate: str
) -> DataFrame:
    """Count checked rows and violations per rule, separately for past rows and rows matching ``recent_predicate``."""
    outcomes = array(*(expr(candidate.rule) for candidate in candidates)).cast(
        "array<boolean>"
    )
    # Pre-aggregate by outcomes before exploding, since most rows violate no rules and so have identical outcomes.
    outcome_counts_df = df.groupBy(
        expr(recent_predicate).alias("recent"), outcomes.alias("outcomes")
    ).count()
    grouped_by_rule = outcome_counts_df.selectExpr(
        "recent", "count", "posexplode(outcomes) AS (number, holds)"
    ).groupBy("number")
    count_aggs = (
        expr(f"sum(IF({period} AND {outcome}, count, 0)) AS {label}_{metric}")
        for label, period in (("past", "NOT recent"), ("recent", "recent"))
        for metric, outcome in (
            ("checked", "holds IS NOT NULL"),
            ("violations", "NOT holds"),
        )
    )
    metadata = {
        field: [getattr(candidate, field) for candidate in candidates]
        for field in CandidateRule._fields
    }
    metadata_cols = (
        get(lit(values).cast("array<string>"), "number").alias(field)
        for field, values in metadata.items()
    )
    return grouped_by_rule.agg(*metadata_cols, *count_aggs).drop("number")


def reference_overlap(
    df: DataFrame, columns: Sequence[str], keys_df: DataFrame
) -> DataFrame:
    """Score each integer column as a candidate foreign key to each key set it shares a value with.

    ``keys_df`` must contain distinct (key_set, key) rows. row_coverage is the fraction of the column's non-null rows
    found in the key set, and key_usage is the fraction of the set's keys that the column uses. A real foreign key
    scores high on both: small integer codes can also match a large set of ids, but use few of them.
    """
    unpivoted_df = df.unpivot([], list(columns), "column_name", "key").dropna()
    # Every value is also assigned to a null key set, whose rows therefore hold the column totals.
    value_counts_df = (
        unpivoted_df.groupBy("column_name", "key")
        .count()
        .withColumn("key_set", lit(None).cast("string"))
    )
    matches_df = value_counts_df.unionByName(
        value_counts_df.drop("key_set").join(keys_df, "key")
    )
    match_counts_df = matches_df.groupBy("column_name", "key_set").agg(
        count("*").alias("matched_values"), F.sum("count").alias("matched_rows")
    )
    coverage_df = match_counts_df.selectExpr(
        "*",
        "matched_rows / max(matched_rows) OVER (PARTITION BY column_name) AS row_coverage",
    )
    return coverage_df.join(keys_df.groupBy("key_set").count(), "key_set").selectExpr(
        *coverage_df.columns, "matched_values / count AS key_usage"
    )


def _conditional_rule_sql(condition: str, rule: str) -> str:
    return f"CASE WHEN {condition} THEN {rule} END"


def _between_sql(name: str, low: float, high: float) -> str:
    """Build a BETWEEN predicate, rounding outward to two significant digits to stay readable and stable across loads."""
    low = max(float(Context(2, ROUND_FLOOR).create_decimal(repr(low))), -float_info.max)
    high = min(
        float(Context(2, ROUND_CEILING).create_decimal(repr(high))), float_info.max
    )
    return f"{name} BETWEEN {low:g} AND {high:g}"
