import pytest

from stewardry.operators.ranking import (
    histogram_quantiles,
    stratified_sample,
    with_rank,
    with_row_number,
)
from tests.comparing import assert_same_rows, collect_rows


def make_ranking_df(spark):
    return spark.range(-300, 300).selectExpr(
        "id", "nullif(pmod(id, 3), 0) AS key", "nullif(hash(id) % 7, 0) AS value"
    )


@pytest.mark.parametrize("broadcast_limit", [-1, "10m"])
def test_rank_matches_window_function(spark, setting, broadcast_limit):
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    expected_df = make_ranking_df(spark).selectExpr(
        "*", "rank() OVER (PARTITION BY key ORDER BY value DESC NULLS FIRST)"
    )
    assert_same_rows(
        with_rank(make_ranking_df(spark), ["key"], "value", "rank"), expected_df
    )


@pytest.mark.parametrize("gap", [1, 10**15])
def test_row_numbers_are_consecutive_across_buckets(spark, setting, gap):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = make_ranking_df(spark).selectExpr(f"id * {gap} AS id", "key")
    expected_df = df.selectExpr("*", "row_number() OVER (PARTITION BY key ORDER BY id)")
    assert_same_rows(with_row_number(df, ["key"], "id", "number"), expected_df)


def test_quantile_is_smallest_value_reaching_cumulative_probability(frame):
    histogram_df = frame(
        "key int, value int, count bigint",
        [(1, 10, 1), (1, 20, 1), (1, 30, 2), (2, 5, 1)],
    )
    quantiles_df = histogram_quantiles(
        histogram_df, ["key"], "value", {"a": 0.25, "b": 0.5, "c": 0.51}
    )
    assert_same_rows(quantiles_df, [(1, 4, 10, 20, 30), (2, 1, 5, 5, 5)])


def test_stratified_sample_depends_on_seed_but_not_partitioning(spark):
    def collect_sample(df, seed):
        return set(collect_rows(stratified_sample(df, ["key"], "id", 10, seed)))

    sample = collect_sample(make_ranking_df(spark), seed=1)
    assert len(sample) == 30 and sum(row.weight for row in sample) == 600
    assert collect_sample(make_ranking_df(spark).repartition(5), seed=1) == sample
    assert collect_sample(make_ranking_df(spark), seed=2) != sample
