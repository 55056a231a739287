from itertools import combinations

from pyspark.sql.functions import count

from stewardry.operators.dedup import (
    distinct_ids,
    duplicate_pairs,
    keep_first,
    keep_last,
    deduplicate_unseen,
    with_duplicate_group_stats,
)
from tests.comparing import assert_same_rows, collect_rows

SCHEMA = "id bigint, name string, note string"
ROWS = [
    (3, "a", "later"),
    (1, "a", None),
    (2, None, "first"),
    (5, None, "last"),
    (4, "b", "alone"),
]


def test_keep_first_preserves_entire_row_and_treats_null_keys_as_equal(frame):
    deduped_df = keep_first(frame(SCHEMA, ROWS), ["name"], "id", count_as="copies")
    assert_same_rows(
        deduped_df, [(1, "a", None, 2), (2, None, "first", 2), (4, "b", "alone", 1)]
    )


def test_distinct_ids_keep_null_negative_and_extreme_values(frame):
    ids = [
        (i,)
        for i in (
            None,
            -(2**63),
            -65,
            -64,
            -1,
            0,
            1,
            31,
            32,
            63,
            64,
            2**40 + 63,
            2**63 - 1,
        )
    ]
    assert_same_rows(distinct_ids(frame("zone bigint", ids * 2), "zone"), ids)
    assert_same_rows(distinct_ids(frame("zone bigint", []), "zone"), [])


def test_keep_last_sorts_nulls_first(frame):
    deduped_df = keep_last(
        frame(SCHEMA, [*ROWS, (9, "a", None)]), ["name"], ["note", "id"]
    )
    assert_same_rows(
        deduped_df, [(3, "a", "later"), (5, None, "last"), (4, "b", "alone")]
    )


def test_deduplicate_unseen_excludes_seen_keys_including_null(frame):
    seen_df = frame("name string", [(None,), ("b",), ("b",), ("z",)])
    assert_same_rows(
        deduplicate_unseen(frame(SCHEMA, ROWS), seen_df, ["name"], "id"),
        [(1, "a", None)],
    )


def test_duplicate_group_stats_are_added_to_every_row_in_group(frame):
    stats_df = with_duplicate_group_stats(
        frame(SCHEMA, ROWS), ["name"], "id", at_least=2
    )
    assert_same_rows(
        stats_df.select("id", "group_size", "first_id"),
        [(1, 2, 1), (3, 2, 1), (2, 2, 2), (5, 2, 2)],
    )


def test_skewed_duplicate_group_is_split_across_partitions(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.enabled", False)
    df = spark.range(150_000).selectExpr(
        "id", "IF(id % 3 = 0, NULL, string(id)) AS name"
    )
    stats_df = with_duplicate_group_stats(df, ["name"], "id", at_least=2).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    partition_counts = collect_rows(
        stats_df.groupBy("group_size", "first_id", "task").agg(count("*").alias("rows"))
    )
    assert {row[:2] for row in partition_counts} == {(50_000, 0)}
    assert (
        max(row.rows for row in partition_counts)
        < sum(row.rows for row in partition_counts) / 2
        == 25_000
    )


def test_duplicate_pairs_emits_each_pair_once_across_blocks(frame):
    rows = [(i, "hot" if i % 3 else f"small {i % 12}") for i in range(60)] + [
        (60, "alone"),
        (61, None),
        (62, None),
    ]
    pairs_df = duplicate_pairs(
        frame("id bigint, name string", rows), "name", "id", rows_per_block=6
    )
    expected = [
        (name_a, id_a, id_b)
        for (id_a, name_a), (id_b, name_b) in combinations(rows, 2)
        if name_a == name_b and name_a is not None
    ]
    assert_same_rows(
        [(name, *sorted(ids)) for name, *ids in collect_rows(pairs_df)], expected
    )
