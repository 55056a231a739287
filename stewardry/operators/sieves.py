"""Bloom filters that isolate the few candidate rows for a join or aggregation, so the rest avoid a shuffle."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, xxhash64

from stewardry.operators.joins import BROADCAST_ROWS
from stewardry.sources.scratch import materialize

# Mask of the three bits that a hash sets in its 64-bit word. Shift amounts are taken modulo 64.
_BITMASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift})))" for shift in (40, 46, 52)
)


@dataclass(frozen=True, eq=False)
class Sieve:
    """A Bloom filter on the ``keys`` columns, stored as a broadcast table of at most ``size`` 64-bit words.

    Matching is null-safe and has no false negatives. False positives are possible, and become more frequent once
    the values far outnumber the words, so matches must still be verified with an exact comparison.
    """

    keys: Sequence[str]
    words: DataFrame
    size: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        at_least: int = 1,
        size: int = BROADCAST_ROWS,
    ) -> "Sieve":
        """Build a filter from the keys that occur ``at_least`` times or more in ``df``. Only hashes are shuffled."""
        hashes = df.select(xxhash64(*keys).alias("_hash"))
        if at_least > 1:
            hashes = hashes.groupBy("_hash").count().filter(col("count") >= at_least)
        words = hashes.groupBy(pmod("_hash", lit(size)).alias("_word")).agg(
            expr(f"bit_or({_BITMASK_SQL}) AS _bits")
        )
        return cls(keys, materialize(words, "sieve"), size)

    def split(
        self, df: DataFrame, also: Column | bool = False
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into candidate matches and the remaining rows.

        The key columns must have the same types as those the filter was built from. ``also`` is a predicate that
        selects additional candidates and must never evaluate to null.
        """
        hashed = df.withColumn("_hash", xxhash64(*self.keys))
        joined = hashed.join(
            broadcast(self.words), pmod("_hash", lit(self.size)) == col("_word"), "left"
        )
        is_match = expr(f"(({_BITMASK_SQL}) & ~coalesce(_bits, 0L)) = 0") | also
        return tuple(
            joined.filter(predicate).drop("_hash", "_word", "_bits")
            for predicate in (is_match, ~is_match)
        )
