"""Ranks, row numbers, quantiles and samples within groups that may be too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc_nulls_first,
    floor,
    least,
    lit,
    log2,
    row_number,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from stewardry.operators.joins import lookup, materialize_for_join
from stewardry.sources.scratch import materialize


def _rank_offsets(
    df: DataFrame, keys: Sequence[str], bucket_col: str, order: Column
) -> DataFrame:
    """Compute _before (the rows in preceding buckets, by ``order``) and _total (group size) per group and bucket."""
    group_window = Window.partitionBy(*keys)
    preceding = group_window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    counts = df.groupBy(*keys, bucket_col).agg(count("*").alias("_rows"))
    sums = {
        "_before": zeroifnull(F.sum("_rows").over(preceding)),
        "_total": F.sum("_rows").over(group_window),
    }
    return materialize_for_join(counts.withColumns(sums).drop("_rows"))


def _with_rank_offsets(
    df: DataFrame, keys: Sequence[str], bucket_col: str, order: Column
) -> DataFrame:
    return lookup(
        df, _rank_offsets(df, keys, bucket_col, order), [*keys, bucket_col], "inner"
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the SQL RANK within each group by ``value_col`` descending, nulls first. Ties share a rank and leave a gap.

    Only the counts per distinct value are sorted, never the rows, so this suits a low-cardinality measure in groups
    of any size.
    """
    with_offsets = _with_rank_offsets(df, keys, value_col, desc_nulls_first(value_col))
    return with_offsets.withColumn(output_col, col("_before") + 1).drop(
        "_before", "_total"
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], unique_id: str, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by ``unique_id``.

    Range partitioning gives evenly sized partitions, however sparse or clustered the ids are. Each partition is
    numbered independently and offset by the row count of the preceding ones. The partitioned data is materialized
    so that both steps see the same partition boundaries.
    """
    sliced = materialize(
        df.repartitionByRange(unique_id).withColumn("_slice", spark_partition_id()),
        "slices",
    )
    local_row_number = row_number().over(
        Window.partitionBy(*keys, "_slice").orderBy(unique_id)
    )
    with_offsets = _with_rank_offsets(sliced, keys, "_slice", asc("_slice"))
    return with_offsets.withColumn(output_col, col("_before") + local_row_number).drop(
        "_slice", "_before", "_total"
    )


def histogram_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, probs: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles and the total count per group from one row per group and value with its ``count``.

    ``probs`` maps output column names to probabilities. The quantile for probability p is the smallest value whose
    cumulative relative frequency is at least p.
    """
    window = Window.partitionBy(*keys)
    cumsum = F.sum("count").over(
        window.orderBy(value_col).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
    )
    cdf = df.withColumn("_reached", cumsum / F.sum("count").over(window))
    quantiles = (
        F.min(when(col("_reached") >= prob, col(value_col))).alias(name)
        for name, prob in probs.items()
    )
    return cdf.groupBy(*keys).agg(F.sum("count").alias("count"), *quantiles)


def stratified_sample(
    df: DataFrame, strata: Sequence[str], unique_id: str, size: int, seed: int
) -> DataFrame:
    """Sample ``size`` rows per stratum, or all rows of a smaller stratum, and add stratum_size and weight.

    The rows with the smallest seeded hash of their id are selected, so the sample does not depend on input order or
    partitioning. A histogram of hash magnitudes narrows the input to a few candidate rows, and only those are
    shuffled and sorted.
    """
    id_hash = shiftrightunsigned(xxhash64(lit(seed), unique_id), 2) + 1
    bucketed = df.withColumn("_magnitude", floor(log2(id_hash)))
    candidates = _with_rank_offsets(
        bucketed, strata, "_magnitude", asc("_magnitude")
    ).filter(col("_before") < size)
    hash_rank = row_number().over(
        Window.partitionBy(*strata).orderBy(id_hash, unique_id)
    )
    sampled = candidates.withColumn("_draw", hash_rank).filter(col("_draw") <= size)
    weight = col("_total") / least("_total", lit(size))
    return sampled.select(
        *df.columns, col("_total").alias("stratum_size"), weight.alias("weight")
    )
