import pytest

from stewardry.operators.dedup import keep_first, find_duplicate_rows
from stewardry.operators.sieves import Sieve
from tests.comparing import assert_same_rows, collect_rows


def test_sieve_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000)
    matched, unmatched = Sieve.of(df.filter("id % 20 = 0"), ["id"], size=500).split(df)
    matched, unmatched = (
        [row.id for row in collect_rows(split_df)] for split_df in (matched, unmatched)
    )
    assert sorted(matched + unmatched) == list(range(20_000))
    assert set(matched) >= set(range(0, 20_000, 20)) and len(matched) < 1200


@pytest.mark.parametrize("size", [1, 1000])
def test_deduplication_is_exact_regardless_of_filter_saturation(frame, size):
    unique_rows = [
        (1, None, None),
        (2, 7, None),
        (3, None, 7),
        *((i, i, 0) for i in range(4, 100)),
    ]
    duplicate_rows = [(100 + i, a, b) for i, a, b in unique_rows[::3]]
    df = frame("id bigint, a int, b int", duplicate_rows + unique_rows)
    duplicate_filter = Sieve.of(df, ["a", "b"], at_least=2, size=size)
    deduped_df = keep_first(df, ["a", "b"], "id", "copies", duplicate_filter)
    assert_same_rows(
        deduped_df, [(*row, 1 if i % 3 else 2) for i, row in enumerate(unique_rows)]
    )
    assert_same_rows(
        find_duplicate_rows(df, ["a", "b"], "id", duplicate_filter), duplicate_rows
    )
