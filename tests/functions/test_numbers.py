from decimal import Decimal

from pyspark.sql.functions import col

from stewardry.functions.numbers import is_finite, signed_log_bucket, rounded_mean
from tests.comparing import assert_same_rows, collect_rows


def test_rounded_mean_rounds_half_away_from_zero(frame):
    cases = [
        (201, 200, Decimal("1.01")),
        (-201, 200, Decimal("-1.01")),
        (1, 3, Decimal("0.33")),
        (None, 0, None),
    ]
    sums = frame("total bigint, n bigint", [case[:2] for case in cases])
    assert_same_rows(sums.select("*", rounded_mean(col("total"), col("n"))), cases)


def test_nan_and_infinities_are_not_finite(frame):
    numbers = frame(
        "x double", [(float(text),) for text in ("nan", "inf", "-inf", "1.7e308")]
    )
    assert_same_rows(numbers.filter(is_finite(col("x"))), [(1.7e308,)])


def test_signed_log_bucket_is_monotonic_and_bounded(frame):
    numbers = frame(
        "x double",
        [(x,) for x in (-1.7e308, -5.0, -0.01, 0.0, 0.01, 0.02, 100.0, 105.0, 1.7e308)],
    )
    buckets = [
        bucket
        for _, bucket in sorted(
            collect_rows(numbers.select("x", signed_log_bucket(col("x"), 16)))
        )
    ]
    assert buckets == sorted(set(buckets))
    assert buckets[-1] - buckets[0] < 40_000
