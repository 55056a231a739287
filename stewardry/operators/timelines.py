"""Per-key time series operations: run detection, sessionization and as-of joins.

A window partitioned only by key would put all rows of a hot key in one task. To avoid that skew, rows are only sorted
within a key and time slice. Windows over a whole key see only a summary of one or two rows per slice.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    lag,
    last,
    lead,
    lit,
    max_by,
    percentile_approx,
    struct,
    when,
)

from stewardry.functions.times import MICROSECOND, time_bucket_index
from stewardry.operators.joins import (
    SALT_COLUMN,
    lookup,
    sample_fraction,
    salt_hot_keys,
    materialize_hot_keys,
)

# Maps each column to an aggregate function that can be reapplied to partial results, such as sum, min or max.
Totals = Mapping[str, Callable[[str], Column]]


def _totals(aggs: Totals) -> list[Column]:
    return [agg_func(name).alias(name) for name, agg_func in aggs.items()]


def collapse_runs(
    events: DataFrame,
    key: str,
    time_col: str,
    state_cols: Sequence[str],
    max_gap: timedelta | None = None,
    aggs: Totals | None = None,
    slice_width: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Collapse a key's consecutive events with equal ``state_cols``, at most ``max_gap`` apart, into one row per run.

    Events must be unique per key and time. Each run has the key, the state columns, the aggregates, started_at and
    ended_at (its first and last event times) and next_at (the key's next event time, or null if there is none).

    Runs are first detected within each time slice. Only a slice's first and last runs can cross its boundaries, so
    only those are merged in a second pass over the whole key.
    """
    aggs = aggs or {}

    def collapse(spans: DataFrame) -> DataFrame:
        window = Window.partitionBy(key, "_slice").orderBy("started_at")
        same_run = col("_may_continue") & lag(struct(*state_cols)).over(
            window
        ).eqNullSafe(struct(*state_cols))
        if max_gap is not None:
            same_run &= col("started_at") <= lag("ended_at").over(window) + lit(max_gap)
        next_at = coalesce("next_at", lead("started_at").over(window))
        flagged = spans.withColumns(
            {"_starts": (~same_run).cast("int"), "next_at": next_at}
        )
        return (
            flagged.withColumn("_run", F.sum("_starts").over(window))
            .groupBy(key, "_slice", "_run", *state_cols)
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                max_by("next_at", "started_at").alias("next_at"),
                *_totals(aggs),
            )
        )

    slice_runs = collapse(
        events.select(
            key,
            *state_cols,
            *aggs,
            time_bucket_index(col(time_col), slice_width).alias("_slice"),
            col(time_col).alias("started_at"),
            col(time_col).alias("ended_at"),
            lit(None).cast(events.schema[time_col].dataType).alias("next_at"),
            lit(True).alias("_may_continue"),
        )
    )
    first_in_slice = col("_run") == 1
    last_in_slice = col("next_at").isNull()
    regrouped = slice_runs.withColumns(
        {
            "_slice": when(~first_in_slice & ~last_in_slice, col("_slice")),
            "_may_continue": first_in_slice,
        }
    )
    return collapse(regrouped).drop("_slice", "_run")


def merge_spans(
    spans: DataFrame,
    key: str,
    max_gap: timedelta,
    aggs: Totals,
    slice_width: timedelta = timedelta(days=7),
) -> DataFrame:
    """Merge each key's intervals (started_at to ended_at) that overlap or are at most ``max_gap`` apart.

    Intervals that start in the same time bucket of width ``max_gap`` always merge, so they are pre-aggregated. The
    results are merged within each time slice, and only then across the whole key.
    """
    agg_exprs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *_totals(aggs),
    ]

    def merge_within(df: DataFrame, *keys: str) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy("started_at")
        merge_cutoff = F.max("ended_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ) + lit(max_gap)
        flagged = df.withColumn("_starts", col("started_at") > merge_cutoff)
        return (
            flagged.withColumn("_run", count_if("_starts").over(window))
            .groupBy(*keys, "_run")
            .agg(*agg_exprs)
        )

    buckets = spans.groupBy(
        key, time_bucket_index(col("started_at"), max_gap).alias("_slot")
    ).agg(*agg_exprs)
    sliced = buckets.withColumn(
        "_slice", time_bucket_index(col("started_at"), slice_width)
    )
    return merge_within(merge_within(sliced, key, "_slice"), key).drop("_run")


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    unique_id: str,
    rows_per_slice: int = 50_000,
) -> DataFrame:
    """Add ``value_col`` to each probe row from its key's latest event at or before its time, or null if there is none.

    Both sides must have the ``key`` and ``time_col`` columns. Events must be unique per key and time and contain no
    nulls (wrap a nullable value in a struct). A probe row with a null key or time never matches.

    The two sides are unioned and sorted together, so the work is linear in both. A key with more than
    ``rows_per_slice`` rows is split into time slices of about that size. Each slice is seeded with the last value
    before it, which makes the slices independent. A slice skewed by a burst of probe rows is salted by ``unique_id``.
    """
    probe_cols, events, partition_cols = (
        probes.columns,
        events.select(key, time_col, value_col),
        [key],
    )
    widths = _slice_widths(
        probes.select(key, time_col).union(events.select(key, time_col)),
        key,
        time_col,
        rows_per_slice,
    )
    if widths is not None:
        slice_index = call_function(
            "div", time_bucket_index(col(time_col), MICROSECOND), col("_width")
        )
        probes, events = (
            lookup(side, widths, [key]).withColumn("_slice", slice_index).drop("_width")
            for side in (probes, events)
        )
        events = events.unionByName(
            _slice_initial_values(probes, events, key, time_col, value_col),
            allowMissingColumns=True,
        )
        probes, events = salt_hot_keys(
            probes, events, [key, "_slice"], unique_id, 2 * rows_per_slice
        )
        partition_cols += ["_slice", SALT_COLUMN]

    # A slice's initial value has a null time, so it sorts first. On equal times, the event sorts before probe rows.
    window = Window.partitionBy(*partition_cols).orderBy(
        asc_nulls_first(time_col), asc_nulls_first("_probe")
    )
    return (
        probes.withColumn("_probe", lit(True))
        .unionByName(events, allowMissingColumns=True)
        .withColumn(value_col, _forward_fill(value_col, window))
        .filter("_probe")
        .select(*probe_cols, value_col)
    )


def _forward_fill(value_col: str, window: WindowSpec) -> Column:
    """Return the last non-null value up to and including the current row."""
    return last(value_col, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _slice_widths(
    df: DataFrame, key: str, time_col: str, rows_per_slice: int
) -> DataFrame | None:
    """Estimate the slice _width in microseconds for keys too large for one slice, or return None if there are none.

    The interquartile range covers half of a key's rows, giving a density estimate that is robust to outlier dates.
    Sampling only determines the widths and does not affect the join result.
    """
    fraction = sample_fraction(rows_per_slice)
    quartiles = percentile_approx(
        time_bucket_index(col(time_col), MICROSECOND), [0.25, 0.75], 100
    ).alias("quartiles")
    num_slices = (count("*") / (fraction * rows_per_slice)).alias("slices")
    hot_keys = (
        df.sample(fraction, seed=0)
        .groupBy(key)
        .agg(quartiles, num_slices)
        .filter("slices > 1")
    )
    widths = hot_keys.selectExpr(
        key, "greatest(floor(2 * (quartiles[1] - quartiles[0]) / slices), 1) AS _width"
    )
    return materialize_hot_keys(widths)


def _slice_initial_values(
    probes: DataFrame, events: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """For each slice with probe rows, return the last value from the key's earlier slices, if there is one."""
    last_values = (
        events.dropna(subset="_slice")
        .groupBy(key, "_slice")
        .agg(max_by(value_col, time_col).alias(value_col))
    )
    probe_slices = (
        probes.select(key, "_slice")
        .dropna()
        .distinct()
        .withColumn("_probed", lit(True))
    )
    # The _probed marker row sorts first within its slice, so it only sees the last values of earlier slices.
    window = Window.partitionBy(key).orderBy("_slice", desc_nulls_last("_probed"))
    return (
        probe_slices.unionByName(last_values, allowMissingColumns=True)
        .withColumn(value_col, _forward_fill(value_col, window))
        .filter(col("_probed") & col(value_col).isNotNull())
        .drop("_probed")
    )
