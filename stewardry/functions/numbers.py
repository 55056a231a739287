"""Numeric column expressions, including exact sums and means."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit, log2, signum, try_divide

MONEY_TOTAL = "decimal(20,2)"


def money_total(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts in a group, or 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL)


def sum_counts(count: Column | str) -> Column:
    """Return the sum of the partial counts in a group, or 0 if there are none."""
    return coalesce(F.sum(count), lit(0)).cast("bigint")


def rounded_mean(total: Column, count: Column) -> Column:
    """Return ``total / count`` for integers, rounded half away from zero to two decimals; null if count is 0.

    Uses decimal division, because a double cannot distinguish an exact rounding tie from nearby values.
    """
    return try_divide(total.cast("decimal(20,0)"), count.cast("decimal(20,0)")).cast(
        "decimal(12,2)"
    )


def is_finite(value: Column) -> Column:
    """Return whether a floating-point value is neither NaN nor infinite; null for null input."""
    return F.abs(value) < float("inf")


def signed_log_bucket(value: Column, buckets_per_doubling: int) -> Column:
    """Return the bucket index of a finite value on a signed log scale. The index is non-decreasing in the value.

    The scale is linear near zero, where it resolves hundredths. The number of buckets is small for any input, so
    grouping by bucket produces a histogram of bounded size.
    """
    value = value.cast("double")
    return floor(
        signum(value) * (log2(F.abs(value) + 1 / 8) + 3) * buckets_per_doubling
    )
