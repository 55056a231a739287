import pytest

from stewardry.operators.survivorship import (
    SurvivorshipRule,
    golden_records,
    merge_records,
    nested_lineage,
    aggregate_field_values,
    value_lineage,
)
from tests.comparing import assert_same_rows

SCHEMA = "entity string, id bigint, seen int, name string"
RECORDS = [
    ("x", 1, 9, None),
    ("x", 2, 1, "first"),
    ("x", 3, 2, "the longest"),
    ("x", 4, 3, "often"),
    ("x", 5, 8, "newest"),
    ("x", 6, 4, "often"),
    ("x", 7, 5, "A"),
    ("x", 8, 6, "z"),
    ("x", 9, None, "last"),
    ("x", 10, 7, None),
    ("blank", 11, 1, None),
    ("blank", 12, 2, None),
]


@pytest.mark.parametrize(
    ("rule", "survivor"),
    [
        (SurvivorshipRule.MINIMUM, "A"),
        (SurvivorshipRule.MAXIMUM, "z"),
        (SurvivorshipRule.MOST_COMPLETE, "the longest"),
        (SurvivorshipRule.MOST_FREQUENT, "often"),
        (SurvivorshipRule.MOST_RECENT, "newest"),
        (SurvivorshipRule.FIRST, "first"),
        ("LAST", "last"),
    ],
)
def test_each_rule_selects_from_non_null_values(frame, rule, survivor):
    records_df = frame(SCHEMA, RECORDS)
    expected = [("x", survivor, 10), ("blank", None, 2)]
    value_stats_df = aggregate_field_values(
        records_df, ["entity"], ["name"], "id", recency="seen"
    )
    assert_same_rows(
        golden_records(value_stats_df, ["entity"], {"name": rule}), expected
    )
    assert_same_rows(
        merge_records(records_df, ["entity"], {"name": rule}, "id", recency="seen"),
        expected,
    )


def test_fields_are_resolved_independently(frame):
    records_df = frame(
        SCHEMA, [("x", 1, 5, "a"), ("x", 2, 7, "b"), ("x", 3, 7, "c"), ("x", 4, 9, "c")]
    )
    rules = {
        "id": SurvivorshipRule.MAXIMUM,
        "seen": SurvivorshipRule.MOST_FREQUENT,
        "name": SurvivorshipRule.MOST_FREQUENT,
    }
    assert_same_rows(
        merge_records(records_df, ["entity"], rules, "id"), [("x", 4, 7, "c", 4)]
    )


@pytest.mark.parametrize(
    "rule", [SurvivorshipRule.MOST_COMPLETE, SurvivorshipRule.MOST_FREQUENT]
)
def test_ties_are_broken_by_lowest_record_id(frame, rule):
    records_df = frame(
        SCHEMA, [("x", 3, 0, "aa"), ("x", 1, 0, "mm"), ("x", 2, 0, "zz")]
    )
    golden_df = golden_records(
        aggregate_field_values(records_df, ["entity"], ["name"], "id"),
        ["entity"],
        {"name": rule},
    )
    assert_same_rows(golden_df, [("x", "mm", 3)])
    assert_same_rows(
        merge_records(records_df, ["entity"], {"name": rule}, "id"), golden_df
    )


def test_nested_and_flat_lineage_report_surviving_value_source_and_alternatives(frame):
    records_df = frame(
        SCHEMA,
        [
            ("x", 10, 0, "Quay."),
            ("x", 9, 0, "Quay"),
            ("x", 11, 0, "Quay"),
            ("alone", 1, 0, "a"),
        ],
    )
    keys = ["entity"]
    rules = {"id": SurvivorshipRule.MINIMUM, "name": SurvivorshipRule.MOST_COMPLETE}
    value_stats_df = aggregate_field_values(records_df, keys, list(rules), "id")

    (nested_row,) = nested_lineage(value_stats_df, keys, rules).collect()
    assert nested_row.asDict(recursive=True) == {
        "entity": "x",
        "source_count": 3,
        "lineage": {
            "id": {
                "value": 9,
                "rule": "MINIMUM",
                "source_id": 9,
                "alternatives": [9, 10, 11],
            },
            "name": {
                "value": "Quay.",
                "rule": "MOST_COMPLETE",
                "source_id": 10,
                "alternatives": ["Quay", "Quay."],
            },
        },
    }
    flat_df = value_lineage(
        value_stats_df, golden_records(value_stats_df, keys, rules), keys, rules
    ).filter("field_name = 'name'")
    assert_same_rows(
        flat_df.drop("entity", "field_name", "rule_name"),
        [("Quay", 9, 2, False), ("Quay.", 10, 1, True)],
    )
