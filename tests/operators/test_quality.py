import pytest
from pyspark.sql.functions import col

from stewardry.operators import quality
from stewardry.operators.profiling import column_profile, content_digest, row_counts
from stewardry.operators.quality import (
    QualityRule,
    filter_invalid_rows,
    optimize_rules_for,
    precompute_rule_flags,
    filter_valid_rows,
    rule_report,
)
from stewardry.sources.scratch import materialize
from tests.comparing import assert_same_rows, get_physical_plan


def test_null_fails_every_rule_that_requires_the_column(frame):
    df = frame(
        "id int, code int, size int",
        [(1, 7, 5), (2, 8, 5), (3, None, -1), (4, 7, None)],
    )
    rules = [
        QualityRule("listed", ["code"], allowed=frame("code int", [(7,)])),
        QualityRule("positive", ["size"], col("size") > 0),
        QualityRule("filled", ["id"]),
    ]
    assert_same_rows(filter_valid_rows(df, rules), [(1, 7, 5)])
    invalid_df = filter_invalid_rows(df, rules).select("id", "failed_rules")
    assert_same_rows(
        invalid_df, [(2, "listed"), (3, "listed,positive"), (4, "positive")]
    )
    expected_report = [
        ("listed", 4, 2, 1, False),
        ("positive", 4, 2, 1, False),
        ("filled", 4, 0, 0, True),
    ]
    assert_same_rows(rule_report(df, rules), expected_report)


def test_precomputed_rule_flags_match_original_rules_without_join(frame):
    df = frame(
        "id int, code int, size int",
        [(1, 7, 5), (2, 8, 5), (3, None, -1), (3, 7, None)],
    )
    rules = [
        QualityRule("is listed", ["code"], allowed=frame("code int", [(7,)])),
        QualityRule("positive", ["size"], col("size") > 0),
    ]
    flagged_df, flag_rules = precompute_rule_flags(df, rules)
    materialized_df = materialize(flagged_df)
    assert_same_rows(
        filter_valid_rows(materialized_df, flag_rules).select(*df.columns),
        filter_valid_rows(df, rules),
    )
    assert_same_rows(
        filter_invalid_rows(materialized_df, flag_rules).select(
            *df.columns, "failed_rules"
        ),
        filter_invalid_rows(df, rules),
    )
    assert "Join" not in get_physical_plan(
        filter_invalid_rows(materialized_df, flag_rules)
    )


def test_column_profile_counts_nans_and_signed_zeros_as_one_distinct_value_each(frame):
    df = frame("x double", [(float("nan"),), (float("nan"),), (0.0,), (-0.0,), (None,)])
    assert_same_rows(column_profile(df), [("x", 1, "double", 5, 4, 2)])


def test_row_counts_include_empty_tables(spark):
    assert_same_rows(
        row_counts({"some": spark.range(3), "none": spark.range(0)}),
        [("some", 3), ("none", 0)],
    )


def test_content_digest_ignores_row_order_but_detects_value_moved_between_columns(
    frame,
):
    def compute_digest(*rows):
        return content_digest(frame("a int, b int", rows)).first()

    assert (
        compute_digest((1, None), (2, 3))
        == compute_digest((2, 3), (1, None))
        != compute_digest((None, 1), (2, 3))
    )


@pytest.mark.parametrize(("broadcast_rows", "is_shuffled"), [(2, False), (1, True)])
def test_large_allowlist_avoids_shuffle_join_when_unknown_values_fit_broadcast_limit(
    spark, frame, setting, monkeypatch, broadcast_rows, is_shuffled
):
    setting("spark.sql.autoBroadcastJoinThreshold", 100)
    monkeypatch.setattr(quality, "BROADCAST_ROWS", broadcast_rows)
    df = frame("a bigint, b bigint", [(1, 2), (-1, 2), (-2, -1), (3, None)])
    allowed_df = spark.range(1000)
    invalid_df = filter_invalid_rows(
        df,
        optimize_rules_for(
            df, [QualityRule(name, [name], allowed=allowed_df) for name in "ab"]
        ),
    )
    assert ("SortMergeJoin" in get_physical_plan(invalid_df)) == is_shuffled
    assert_same_rows(invalid_df, [(-1, 2, "a"), (-2, -1, "a,b"), (3, None, "b")])
