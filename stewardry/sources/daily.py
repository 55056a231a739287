"""A date-partitioned table, for jobs that update a few days at a time or deduplicate against their full history.

The table itself serves as the deduplication state, so no separate state store is needed, and a load is compared only
with the partitions that it touches.
"""

from collections.abc import Collection, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, sequence, to_date, xxhash64

from stewardry.functions.times import to_date_string
from stewardry.operators.dedup import deduplicate_unseen
from stewardry.operators.joins import BROADCAST_ROWS
from stewardry.sources.lake import Lake
from stewardry.sources.versioned import DAY_COLUMN, Load


class Extent(NamedTuple):
    """The date partitions and row count of a load."""

    days: list[str]
    rows: int

    @classmethod
    def of(
        cls, rows: DataFrame, time: str, margin: timedelta = timedelta()
    ) -> "Extent":
        """Compute a load's extent, including days within ``margin`` of any row. Collects one row per date range."""
        start_date, end_date = (
            to_date(col(time) + lit(offset)) for offset in (-margin, margin)
        )
        date_ranges = (
            rows.groupBy(start_date.alias("first"), end_date.alias("last"))
            .count()
            .dropna()
        )
        counts = date_ranges.select(
            sequence("first", "last").cast("array<string>"), "count"
        ).collect()
        return cls(
            sorted({day for days, _ in counts for day in days}),
            sum(row_count for _, row_count in counts),
        )


class DailyTable:
    """A versioned table partitioned by the date of its ``time`` column, which must not be null.

    Both append methods return the rows that the load stored. They are idempotent: a repeated load writes nothing and
    returns the same rows, so downstream steps can be retried too.
    """

    def __init__(self, lake: Lake, name: str, time: str):
        self.table = lake.table(name, partition_by=[DAY_COLUMN])
        self._time = time

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read all rows, or only the given days (e.g. '2025-07-01'). Other partitions are not listed or opened."""
        return self.table.read_part(self.table.commit(), days)

    def replace(
        self,
        rows: DataFrame,
        load: Load | None = None,
        days: Collection[str] | None = None,
    ) -> None:
        """Overwrite the whole table, or only the partitions in ``days``, with ``rows``."""
        if days is None:
            self.table.replace(self._by_day(rows), load)
        else:
            base_commit = self.table.commit()
            self.table.rewrite(
                base_commit,
                self.table.files(base_commit, days=days),
                self._by_day(rows),
                "REPLACE DAYS",
                load,
            )

    def append(self, rows: DataFrame, load: Load) -> DataFrame:
        """Append all rows without deduplication."""
        if not self.table.has(load):
            self.table.compact_if_due()
            self.table.append(self._by_day(rows), load=load)
        return self.table.read_load(load)

    def append_new(
        self,
        rows: DataFrame,
        key_columns: Sequence[str],
        extent: Extent,
        load: Load,
        order: str | None = None,
    ) -> DataFrame:
        """Deduplicate on ``key_columns`` and append the rows whose key is not already in the table.

        Duplicates must have the same timestamp. If they can differ in other columns, ``order`` determines which is
        kept. The ``extent`` may be computed from any superset of the rows.
        """
        existing = None
        if self.table.latest():
            existing = self.read(extent.days)
            if extent.rows <= BROADCAST_ROWS:
                # Broadcast a small load's key hashes so that only existing rows with a matching hash are shuffled.
                key_hash = xxhash64(*key_columns).alias("_digest")
                existing = existing.select("*", key_hash).join(
                    broadcast(rows.select(key_hash)), "_digest", "left_semi"
                )
        return self.append(deduplicate_unseen(rows, existing, key_columns, order), load)

    def _by_day(self, rows: DataFrame) -> DataFrame:
        """Add the partition column and rebalance on it to avoid small files, as each task writes one file per day."""
        return rows.withColumn(DAY_COLUMN, to_date_string(self._time)).hint(
            "rebalance", DAY_COLUMN
        )
