"""Exact deduplication. Nulls compare equal, and "first" always refers to an explicit order, as Spark has no row order.

Rows are selected by aggregation instead of a window, so partial aggregation reduces hot keys before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    explode,
    explode_outer,
    expr,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from stewardry.operators.joins import salted_lookup, spread
from stewardry.operators.sieves import Sieve


def build_duplicate_key_filter(df: DataFrame, keys: Sequence[str]) -> Sieve:
    """Build a filter that matches every row whose key occurs more than once, with possible false positives."""
    return Sieve.of(df, keys, at_least=2)


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    count_as: str | None = None,
    repeats: Sieve | None = None,
) -> DataFrame:
    """Keep the row with the smallest ``order_col`` for each key. ``order_col`` must be unique and non-null.

    ``count_as`` adds a column with the key's row count. Pass the result of ``build_duplicate_key_filter`` as
    ``repeats`` to shuffle only the potential duplicates.
    """
    candidates_df, unique_df = repeats.split(df) if repeats else (df, None)
    value_aggs = [
        min_by(name, order_col).alias(name)
        for name in df.columns
        if name not in {*keys, order_col}
    ]
    deduplicated_df = candidates_df.groupBy(*keys).agg(
        F.min(order_col).alias(order_col), *value_aggs, count("*").alias("_rows")
    )
    if unique_df is not None:
        deduplicated_df = deduplicated_df.unionByName(
            unique_df.withColumn("_rows", lit(1))
        )
    return deduplicated_df.select(
        *df.columns, *([col("_rows").alias(count_as)] if count_as else [])
    )


def keep_last(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Keep the last row for each key, ordered by ``order_cols`` with nulls first. Tied rows must be identical."""
    value_struct = struct(*(name for name in df.columns if name not in keys))
    deduplicated_df = df.groupBy(*keys).agg(
        max_by(value_struct, struct(*order_cols)).alias("_winner")
    )
    return deduplicated_df.select(*keys, "_winner.*").select(*df.columns)


def deduplicate_unseen(
    df: DataFrame,
    seen_df: DataFrame | None,
    keys: Sequence[str],
    order_col: str | None = None,
) -> DataFrame:
    """Return one row for each key that is not in ``seen_df``, using a single shuffle.

    Any non-key columns are taken from the row with the smallest ``order_col``.
    """
    combined_df = df.withColumn("_seen", lit(False))
    if seen_df is not None:
        combined_df = combined_df.unionByName(
            seen_df.select(*keys, lit(True).alias("_seen")), allowMissingColumns=True
        )
    value_aggs = [
        min_by(name, order_col).alias(name) for name in df.columns if name not in keys
    ]
    deduplicated_df = combined_df.groupBy(*keys).agg(
        bool_or("_seen").alias("_seen"), *value_aggs
    )
    return deduplicated_df.filter(~col("_seen")).select(*df.columns)


def distinct_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Return the distinct values of an integer column as bigint, including null.

    On a large table every task may see nearly all ids, so each range of 64 ids is shuffled as a single bitmap row.
    """
    ids_df = df.select(col(id_col).cast("bigint").alias("id"))
    bitmaps_df = ids_df.groupBy(expr("id & -64 AS lowest")).agg(
        expr("bit_or(shiftleft(1L, int(id & 63))) AS bits")
    )
    bit_position = explode_outer(
        expr("filter(sequence(0, 63), place -> getbit(bits, place) = 1)")
    ).alias("place")
    return bitmaps_df.select("lowest", bit_position).select(
        (col("lowest") + col("place")).alias(id_col)
    )


def with_duplicate_group_stats(
    df: DataFrame, keys: Sequence[str], order_col: str, at_least: int = 1
) -> DataFrame:
    """Return rows whose key occurs ``at_least`` times, adding group_size and first_id (the smallest ``order_col``)."""
    group_stats_df = df.groupBy(*keys).agg(
        count("*").alias("group_size"), F.min(order_col).alias("first_id")
    )
    return salted_lookup(
        df,
        group_stats_df.filter(col("group_size") >= at_least),
        keys,
        order_col,
        "inner",
    )


def find_duplicate_rows(
    df: DataFrame, keys: Sequence[str], order_col: str, repeats: Sieve | None = None
) -> DataFrame:
    """Return the rows that ``keep_first`` drops. Only key hashes and the potential duplicates are shuffled."""
    candidates_df, _ = (repeats or build_duplicate_key_filter(df, keys)).split(df)
    first_ids_df = (
        candidates_df.groupBy(*keys)
        .agg(F.min(order_col).alias(order_col))
        .select(order_col)
    )
    return candidates_df.join(first_ids_df, order_col, "left_anti").select(*df.columns)


def duplicate_pairs(
    df: DataFrame, key: str, unique_id_col: str, rows_per_block: int = 500
) -> DataFrame:
    """Return each unordered pair of rows with the same non-null ``key`` once, suffixing other columns with _a and _b.

    The output is quadratic in the group size, so prefer ``with_duplicate_group_stats`` unless you need the pairs. Each
    group is split into blocks and each pair of blocks is joined as a separate tile, so no task holds an entire group.
    """
    num_blocks = ceil(col("group_size") / rows_per_block)
    duplicates_df = with_duplicate_group_stats(
        df, [key], unique_id_col, at_least=2
    ).withColumns(
        {
            "_block": pmod(xxhash64(unique_id_col), num_blocks),
            "_last_block": num_blocks - 1,
        }
    )
    join_keys = [key, "_row", "_column"]
    value_cols = df.drop(key).columns

    def replicate_to_tiles(
        suffix: str, tile_row: Column, tile_column: Column
    ) -> DataFrame:
        suffixed_cols = (col(name).alias(name + suffix) for name in value_cols)
        return spread(
            duplicates_df.select(
                key,
                tile_row.alias("_row"),
                tile_column.alias("_column"),
                *suffixed_cols,
            ),
            join_keys,
        )

    left_df = replicate_to_tiles(
        "_a", col("_block"), explode(sequence("_block", "_last_block"))
    )
    right_df = replicate_to_tiles(
        "_b", explode(sequence(lit(0), "_block")), col("_block")
    )
    is_canonical_pair = (col("_row") < col("_column")) | (
        col(f"{unique_id_col}_a") < col(f"{unique_id_col}_b")
    )
    return (
        left_df.join(right_df.hint("merge"), join_keys)
        .filter(is_canonical_pair)
        .drop("_row", "_column")
    )
