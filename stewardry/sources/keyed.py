"""A versioned table with one current row per key, updated by writing only the changed rows."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from stewardry.functions.times import to_date_string
from stewardry.operators.changes import difference
from stewardry.sources.versioned import (
    DAY_COLUMN,
    REMOVED,
    Commit,
    Days,
    Load,
    VersionedTable,
)


class KeyedTable:
    """A merge-on-read table: each upsert is an append, and reads return the last written row for each key.

    Write cost is therefore proportional to batch size, and accumulated writes are compacted periodically.
    If ``time`` names a timestamp key column, methods accept ``days`` to skip the rows of all other days.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        time: str | None = None,
        fan_in: int = 8,
    ):
        self.table = VersionedTable(spark, path, keys=keys)
        self.keys = list(keys)
        self._time = time
        self._fan_in = fan_in

    def read(
        self,
        matching: DataFrame | None = None,
        version: int | None = None,
        days: Days = None,
    ) -> DataFrame:
        """Read the current rows, optionally semi-joined with ``matching``, which holds a subset of the key columns."""
        return self.table.read_part(self.table.commit(version), days, matching)

    def upsert(self, df: DataFrame, load: Load | None = None) -> Commit:
        """Commit one row per changed key. A row whose optional ``REMOVED`` column is true deletes its key."""
        if load and self.table.has(load):
            return self.table.commit()
        self.table.compact_if_due(self._fan_in)
        if REMOVED not in df.columns:
            df = df.withColumn(REMOVED, lit(False))
        return self.table.append(
            df.withColumn(DAY_COLUMN, to_date_string(self._time)) if self._time else df,
            load=load,
        )

    def replace_matching(
        self, matching: DataFrame, df: DataFrame, load: Load, days: Days = None
    ) -> Commit:
        """Replace all rows selected by ``matching`` with ``df``, writing only the differences."""
        if not self.table.latest():
            return self.upsert(df, load)
        changes_df = difference(self.read(matching, days=days), df, self.keys)
        return self.upsert(
            changes_df.selectExpr(*self.keys, "after.*", f"after IS NULL AS {REMOVED}"),
            load,
        )

    def accumulate(
        self,
        totals_df: DataFrame,
        aggregations: Mapping[str, Callable[[str], Column]],
        load: Load,
        days: Days = None,
    ) -> Commit:
        """Merge partial aggregates (one row per key) into the stored aggregates, exactly once per load."""
        if self.table.latest():
            combined_df = totals_df.unionByName(
                self.read(totals_df.select(*self.keys), days=days)
            )
            totals_df = combined_df.groupBy(*self.keys).agg(
                *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
            )
        return self.upsert(totals_df, load)
