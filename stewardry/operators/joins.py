"""Join helpers that handle skewed keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from stewardry.sources.scratch import materialize, materialize_measuring

SALT_COLUMN = "_piece"

# A join side with narrow, fixed-width rows gets a broadcast hint only if it is known to have at most this many.
BROADCAST_ROWS = 1_000_000

# Keys may be strings, so a table of hot keys gets a broadcast hint only up to this many rows.
_MAX_BROADCAST_KEYS = 50_000

# ``salted_lookup`` splits a hot key into salt buckets of about this many rows.
ROWS_PER_SALT_BUCKET = 5000

# Expected number of sampled rows for a key that fills one salt bucket, when sampling to detect hot keys.
_SAMPLES_PER_SALT_BUCKET = 50


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "left",
) -> DataFrame:
    """Join ``lookup_df`` to ``rows`` with null-safe equality, dropping the key columns of ``lookup_df``.

    ``on`` lists the shared join keys, or maps the keys of ``rows`` to those of ``lookup_df``.

    There is no broadcast hint: Spark broadcasts ``lookup_df`` if its estimated or measured size allows, and
    otherwise shuffles and splits hot keys of ``rows`` across tasks. This skew join optimization requires both sides
    to come straight from a shuffle, which a plain join against a ``groupBy`` on the same key does not. The
    null-safe condition hashes differently from that ``groupBy``, so the optimization still applies.
    """
    keys = dict(on) if isinstance(on, Mapping) else {name: name for name in on}
    aliases = {right_key: f"_lookup_{i}" for i, right_key in enumerate(keys.values())}
    condition = [
        col(left_key).eqNullSafe(col(aliases[right_key]))
        for left_key, right_key in keys.items()
    ]
    return rows.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the session's broadcast threshold. No job is run."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def materialize_for_join(aggregated: DataFrame) -> DataFrame:
    """Materialize an aggregate of a large table before joining it back, so Spark knows whether it can broadcast it.

    Spark estimates an aggregate to be as large as its input, and would shuffle the other side before seeing its size.
    """
    return (
        aggregated
        if is_broadcastable(aggregated)
        else materialize(aggregated, "summary")
    )


def with_exists_flag(
    rows: DataFrame, column: str, unique_ids: DataFrame, flag_column: str
) -> DataFrame:
    """Add ``flag_column``: whether ``column`` is in ``unique_ids`` (one column, no duplicates). Nulls never match."""
    (id_column,) = unique_ids.columns
    flagged_ids = unique_ids.dropna().withColumn(flag_column, lit(True))
    return lookup(rows, flagged_ids, {column: id_column}).withColumn(
        flag_column, col(flag_column).isNotNull()
    )


def spread(rows: DataFrame, keys: Sequence[str], at_least: int = 1) -> DataFrame:
    """Repartition by ``keys`` into partitions AQE cannot coalesce, for a stage that is expensive for its input size."""
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism, at_least), *keys
    )


def sample_fraction(rows_per_piece: int) -> float:
    """Return the sampling fraction needed to detect keys with more than ``rows_per_piece`` rows."""
    return min(1.0, _SAMPLES_PER_SALT_BUCKET / rows_per_piece)


def materialize_hot_keys(hot_keys: DataFrame) -> DataFrame | None:
    """Materialize sampled hot keys so both join sides and every retry see the same set. Return None if empty."""
    hot_keys, metrics = materialize_measuring(hot_keys, "hot-keys", keys=count("*"))
    if not metrics["keys"]:
        return None
    return broadcast(hot_keys) if metrics["keys"] <= _MAX_BROADCAST_KEYS else hot_keys


def salt_hot_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    rows_per_piece: int,
) -> tuple[DataFrame, DataFrame]:
    """Salt keys with more than about ``rows_per_piece`` rows in ``skewed_df``, adding ``SALT_COLUMN`` to both sides.

    Each row of ``skewed_df`` is hashed on ``salt_by`` to one salt bucket of its key, and each row of ``other_df`` is
    replicated to all of them. A join or window on the keys and ``SALT_COLUMN`` thus sees every combination once. Use
    this for skew that Spark does not handle itself, such as windows, and joins whose output is far larger than their
    input. Sampling only sets the number of buckets and does not affect the result.
    """
    fraction = sample_fraction(rows_per_piece)
    bucket_counts = (
        skewed_df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(ceil(count("*") / (fraction * rows_per_piece)))
    )
    return salt_keys(skewed_df, other_df, keys, salt_by, bucket_counts)


def salt_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    bucket_counts: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Like ``salt_hot_keys``, but ``bucket_counts`` gives the keys and, in its last column, their salt bucket counts."""
    hot_keys = materialize_hot_keys(
        bucket_counts.toDF(*keys, "_pieces").filter(col("_pieces") > 1)
    )
    if hot_keys is None:
        return skewed_df.withColumn(SALT_COLUMN, lit(0)), other_df.withColumn(
            SALT_COLUMN, lit(0)
        )

    num_buckets = coalesce("_pieces", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return lookup(df, hot_keys, keys).withColumn(SALT_COLUMN, salt).drop("_pieces")

    return (
        add_salt(skewed_df, pmod(xxhash64(salt_by), num_buckets)),
        add_salt(other_df, explode(sequence(lit(0), num_buckets - 1))),
    )


def salted_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], unique_id: str, how: str
) -> DataFrame:
    """Like ``lookup``, for skew caused by duplicate records.

    Spark detects skew by shuffle size in bytes, and duplicates compress too well to be detected. They are salted
    instead, unless either side is small enough to broadcast.
    """
    if is_broadcastable(rows) or is_broadcastable(lookup_df):
        return lookup(rows, lookup_df, keys, how)
    rows, lookup_df = salt_hot_keys(
        rows, lookup_df, keys, unique_id, ROWS_PER_SALT_BUCKET
    )
    return lookup(rows, lookup_df, [*keys, SALT_COLUMN], how).drop(SALT_COLUMN)
