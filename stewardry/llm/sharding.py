"""Size-bounded sharding by extendible hashing (Fagin, Nievergelt, Pippenger and Strong, 1979).

A bucket holds the documents that share a hash prefix. It splits on the next bit only if it exceeds the byte limit, so
a document can be located by id alone, and growing the corpus changes only the shards that overflow.

A hash has 40 bits from the id followed by 22 from the text, so rows with the same id can also be split. Hashes and
buckets are encoded with a leading 1 bit: the root is bucket 1, and bucket b splits into 2b and 2b + 1.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    greatest,
    length,
    lit,
    overlay,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    substring_index,
    to_json,
    when,
    xxhash64,
)

from stewardry.llm.corpus import doc_id, materialize_to_parquet, text_bytes
from stewardry.llm.running_sums import lot, with_exclusive_prefix_sum
from stewardry.operators.joins import BROADCAST_ROWS

ID_BITS, TEXT_BITS = 40, 22
HASH_BITS = ID_BITS + TEXT_BITS

# Extra bits each pass examines beyond what a uniform split would need, so that one pass nearly always suffices.
_SPARE_BITS = 4


def _id_bucket(document_id: Column) -> Column:
    return shiftrightunsigned(xxhash64(document_id), 64 - ID_BITS) + (1 << ID_BITS)


def _hash() -> Column:
    text_hash = shiftrightunsigned(xxhash64(text_bytes()), 64 - TEXT_BITS)
    return (shiftleft(_id_bucket(doc_id()), TEXT_BITS) + text_hash).alias("hash")


def _bucket_at_depth(hash_col: str, depth: Column | int) -> Column:
    return call_function("shiftright", col(hash_col), HASH_BITS - lit(depth))


def _bucket_label(bucket: Column) -> Column:
    """Format a bucket as 'b' followed by its hash prefix bits."""
    return overlay(F.bin(bucket), lit("b"), 1)


def build_directory(docs: DataFrame, max_bytes: int) -> DataFrame:
    """Return the non-empty leaf buckets as (bucket, depth, documents, bytes, largest).

    Sizes are in bytes of UTF-8 text. A bucket exceeds the limit only if all its rows have the same hash. The directory
    is a table with one row per bucket, so a deep bucket does not double its size.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be at least 1")
    aggs = (
        F.sum("documents").alias("documents"),
        F.sum("bytes").alias("bytes"),
        F.max("largest").alias("largest"),
    )
    aggs += F.min("low").alias("low"), F.max("high").alias("high")
    needs_split = (col("bytes") > max_bytes) & (col("low") < col("high"))
    sibling_window = Window.partitionBy(shiftright("bucket", 1))
    parent_needs_split = (F.sum("bytes").over(sibling_window) > max_bytes) & (
        F.min("low").over(sibling_window) < F.max("high").over(sibling_window)
    )

    doc_sizes = materialize_to_parquet(
        docs.select(_hash(), length(text_bytes()).cast("bigint").alias("bytes")),
        "sizes",
    )
    pending = doc_sizes.selectExpr(
        "hash AS low", "hash AS high", "1L AS documents", "bytes", "bytes AS largest"
    )
    (largest_bucket_bytes,) = doc_sizes.agg(coalesce(F.sum("bytes"), lit(0))).first()
    leaves, min_depth = [], 0
    while largest_bucket_bytes is not None:
        max_depth = min(
            HASH_BITS,
            min_depth
            + (largest_bucket_bytes // max_bytes).bit_length()
            + _SPARE_BITS * 2 ** len(leaves),
        )
        deepest_buckets = pending.groupBy(_bucket_at_depth("low", max_depth)).agg(*aggs)
        levels = deepest_buckets.withColumn(
            "depth", explode(sequence(lit(min_depth), lit(max_depth)))
        )
        buckets = levels.groupBy(
            "depth", _bucket_at_depth("low", col("depth")).alias("bucket")
        ).agg(*aggs)
        buckets = buckets.withColumn("exists", parent_needs_split | (col("depth") == 0))
        buckets = materialize_to_parquet(
            buckets.filter(
                col("exists") & (~needs_split | (col("depth") == max_depth))
            ),
            "buckets",
        )
        leaves.append(buckets.filter(~needs_split))
        oversized = buckets.filter(needs_split)
        (largest_bucket_bytes,) = oversized.agg(F.max("bytes")).first()
        pending = pending.join(
            oversized.select("bucket"),
            _bucket_at_depth("low", max_depth) == col("bucket"),
            "left_semi",
        )
        min_depth = max_depth + 1
    return reduce(DataFrame.unionByName, leaves).select(
        "bucket", "depth", "documents", "bytes", "largest"
    )


def assign_shards(docs: DataFrame, max_bytes: int, column: str = "shard") -> DataFrame:
    """Return ``docs`` with a shard label such as 'b0110' in ``column``, replacing that column if it exists.

    A shard holds at most ``max_bytes`` of text, with null text counting as zero. A larger document gets its own shard.
    Duplicate rows share a hash, so on overflow they are split in read order into pages 'b0110', 'b0110-1' and so on.
    """
    directory = build_directory(docs, max_bytes)
    overflows = (col("bytes") > max_bytes) & (col("documents") > 1)
    n_buckets, min_depth, any_overflows = directory.agg(
        count("*"), F.min("depth"), F.max(overflows)
    ).first()
    # Bucket depths vary little, so joining on the shortest hash prefix matches each document to only a few buckets.
    min_depth = min_depth or 0
    directory = directory.withColumn(
        "slot", expr(f"shiftright(bucket, depth - {min_depth})")
    )
    directory = broadcast(directory) if n_buckets <= BROADCAST_ROWS else directory
    hashed_rows = docs.select(struct("*").alias("row"), _hash()).withColumn(
        "slot", _bucket_at_depth("hash", min_depth)
    )
    bucketed_rows = hashed_rows.join(directory, "slot").filter(
        _bucket_at_depth("hash", col("depth")) == col("bucket")
    )

    def add_shard_label(df: DataFrame, page: Column) -> DataFrame:
        label = concat_ws(
            "-", _bucket_label(col("bucket")), when(col("page") > 0, col("page"))
        )
        return (
            df.withColumn("page", page)
            .select(col("row").withField(column, label).alias("row"))
            .select("row.*")
        )

    single_page_rows = add_shard_label(bucketed_rows.filter(~overflows), lit(0))
    if not any_overflows:
        return single_page_rows
    overflow_rows = materialize_to_parquet(
        bucketed_rows.filter(overflows).withColumn("lot", lot()), "repeated-rows"
    )
    numbered_rows = with_exclusive_prefix_sum(
        overflow_rows, "number", lit(1), "bucket", ["lot"], [xxhash64(to_json("row"))]
    )
    rows_per_page = greatest(floor(max_bytes / col("largest")), lit(1))
    return single_page_rows.union(
        add_shard_label(numbered_rows, floor(col("number") / rows_per_page))
    )


def write_shards(
    docs: DataFrame, path: str, max_bytes: int, column: str = "shard"
) -> DataFrame:
    """Write ``docs`` to a new ``path`` as Parquet partitioned by shard, then read the table back and return it."""
    sharded = assign_shards(docs, max_bytes, column)
    sharded.repartition(column).write.partitionBy(column).parquet(path)
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def find_document(
    shards: DataFrame, document_id: int, column: str = "shard"
) -> DataFrame:
    """Return the rows with this id. On a written table, partition pruning reads only the shard matching its hash."""
    id_label = _bucket_label(_id_bucket(lit(document_id).cast("bigint")))
    shard_prefix = substring_index(column, "-", 1)
    return shards.filter(
        id_label.startswith(shard_prefix) | shard_prefix.startswith(id_label)
    ).filter(col("doc_id") == document_id)
