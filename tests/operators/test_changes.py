from stewardry.operators.changes import (
    apply_changes,
    classify_changes,
    difference,
    get_latest_changes,
)
from tests.comparing import assert_same_rows

SCHEMA = "id int, size int, note string"
TARGET = [(1, 10, "a"), (2, 20, "b"), (3, 30, "c"), (4, None, "d")]


def test_upserts_and_deletes_are_applied_and_detected_by_difference(frame):
    target_df = frame(SCHEMA, TARGET)
    change_rows = [
        (1, None, False),
        (2, 0, True),
        (4, None, False),
        (5, 50, False),
        (6, 0, True),
    ]
    changes_df = classify_changes(
        target_df.select("id"),
        frame("id int, size int, gone boolean", change_rows),
        "id",
        "gone",
    )
    merged_df = apply_changes(target_df, changes_df, "id")
    assert_same_rows(
        merged_df, [(1, None, "a"), (3, 30, "c"), (4, None, "d"), (5, 50, None)]
    )
    assert_same_rows(
        difference(target_df, merged_df, ["id"]).select(
            "id", "change_type", "changed_columns"
        ),
        [(1, "update", "size"), (2, "delete", None), (5, "insert", None)],
    )


def test_unchanged_rows_are_not_shuffled_when_changes_are_too_large_to_broadcast(
    spark, frame, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.enabled", False)
    target_df = spark.range(500, numPartitions=1).selectExpr("id", "1 AS size")
    change_rows = [
        (0, "update", None, "new"),
        (1, "delete", 0, None),
        (500, "insert", 5, "added"),
    ]
    merged_df = apply_changes(
        target_df,
        frame("id bigint, action string, size int, note string", change_rows),
        "id",
    )
    assert_same_rows(
        merged_df,
        [(0, None, "new"), *((i, 1, None) for i in range(2, 500)), (500, 5, "added")],
    )
    assert (
        len(
            {
                partition_id
                for size, partition_id in merged_df.selectExpr(
                    "size", "spark_partition_id()"
                ).collect()
                if size == 1
            }
        )
        == 1
    )


def test_get_latest_changes_keeps_only_changes_newer_than_current_row(frame):
    changes_df = frame(
        SCHEMA,
        [
            (1, 9, "older"),
            (2, 20, "same"),
            (3, 31, "newer"),
            (4, 0, "dated"),
            (5, None, "new"),
        ],
    )
    latest_df = get_latest_changes(changes_df, frame(SCHEMA, TARGET), "id", ["size"])
    assert_same_rows(
        latest_df.select("note", "replaced.note"),
        [("newer", "c"), ("dated", "d"), ("new", None)],
    )
