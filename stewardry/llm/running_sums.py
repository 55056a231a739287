"""Running sums over groups of any size, including skewed groups with millions of identical rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, shiftright

ROWS_PER_CHUNK = 1 << 13


def lot() -> Column:
    """Return a chunk id shared by up to ``ROWS_PER_CHUNK`` adjacent rows, used to partition otherwise identical rows.

    A retried task may assign different ids, so the column must be materialized before anything depends on it.
    """
    return shiftright(monotonically_increasing_id(), ROWS_PER_CHUNK.bit_length() - 1)


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_col: str,
    chunk_cols: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add ``output_col``, the sum of ``value`` over the preceding rows of each group.

    Rows are ordered by ``chunk_cols`` and then ``order_by``. A window partition holds only the rows of one chunk or
    the chunk totals of one group. None of these keys may be null.
    """
    keys = [group_col, *chunk_cols]
    chunk_totals = df.groupBy(*keys).agg(F.sum(value).alias(output_col))
    chunk_offsets = chunk_totals.withColumn(
        output_col,
        F.sum(output_col).over(Window.partitionBy(group_col).orderBy(*chunk_cols))
        - col(output_col),
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Force a shuffle: identical rows compress so well that Spark would broadcast them to the single task holding
    # their group's totals.
    joined = df.join(chunk_offsets.hint("shuffle_hash"), keys)
    return joined.withColumn(
        output_col, col(output_col) + F.sum(value).over(running_window) - value
    )
