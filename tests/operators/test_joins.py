from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from stewardry.operators.joins import (
    SALT_COLUMN,
    lookup,
    salt_hot_keys,
    with_exists_flag,
)
from tests.comparing import assert_same_rows, get_physical_plan


def make_skewed_df(spark, num_rows):
    """Build a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(num_rows, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 1000) AS key"
    )


def test_lookup_is_null_safe(frame):
    df = frame("key int", [(1,), (2,), (None,)])
    lookup_df = frame("code int, label string", [(1, "one"), (None, "none")])
    assert_same_rows(
        lookup(df, lookup_df, {"key": "code"}), [(1, "one"), (2, None), (None, "none")]
    )


def test_exists_flag_is_false_for_null_keys(frame):
    flagged_df = with_exists_flag(
        frame("key int", [(1,), (2,), (None,)]),
        "key",
        frame("id int", [(1,), (None,)]),
        "known",
    )
    assert_same_rows(flagged_df, [(1, True), (2, False), (None, False)])


def test_lookup_uses_skew_join_when_own_aggregate_is_too_large_to_broadcast(
    spark, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    setting("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = make_skewed_df(spark, 30_000)
    joined_df = lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_salting_bounds_bucket_size_and_preserves_join_matches(spark):
    lookup_df = spark.range(1000).selectExpr("id AS key")
    skewed_df, lookup_df = salt_hot_keys(
        make_skewed_df(spark, 30_000), lookup_df, ["key"], "id", rows_per_piece=500
    )
    assert (
        skewed_df.groupBy("key", SALT_COLUMN).count().agg(F.max("count")).first()[0]
        < 1000
    )
    assert skewed_df.join(lookup_df, ["key", SALT_COLUMN]).agg(
        count("*"), count_distinct("id")
    ).first() == (30_000, 30_000)
