"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (LSH).

Each fingerprint bit is assigned a non-zero vector of radius + 1 bits. Each such vector v defines a mask that selects
the bits whose vector has an odd dot product with v (Pagh, "CoveringLSH: Locality-Sensitive Hashing without False
Negatives", 2018). The vectors of ``radius`` differing bits cannot span the whole space, so some v is orthogonal to all
of them and its mask excludes those bits. Each pair within the radius therefore shares a bucket under at least one mask.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    min_by,
    struct,
    to_json,
    when,
)

from stewardry.llm.arrays import parent_indices, find_runs
from stewardry.llm.corpus import (
    doc_id,
    row_key,
    materialize_to_parquet,
    text_bytes,
    use_small_batches,
)
from stewardry.operators.graphs import connected_components
from stewardry.operators.joins import (
    lookup,
    salted_lookup,
    sample_fraction,
    materialize_hot_keys,
)
from stewardry.sources.tables import create_small_dataframe

SEED = 42

# Up to this radius, all 2^(radius + 1) - 1 vectors can be assigned to the 64 bits, so each mask selects about half.
MAX_RADIUS = 5

_HASHES_PER_BATCH = 50_000


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of a binary text column as a bigint.

    ASCII letters are lowercased and the text is split on ASCII whitespace. A bit is set if it is set in more than half
    of the shingles' XXH64 hashes, counting duplicates. A text with fewer than ``shingle_words`` words forms a single
    shingle, and a text with no words hashes to 0.
    """

    def compute_fingerprint(data: bytes) -> bytes:
        words = data.lower().split()
        shingles = zip(
            *(islice(words, i, None) for i in range(min(shingle_words, len(words))))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _HASHES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + _HASHES_PER_BATCH].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).tobytes()

    @arrow_udf("bigint")
    def simhashes(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(b"".join(map(compute_fingerprint, texts.to_pylist())), "<i8")
        )

    return simhashes(text)


def covering_masks(radius: int, fixed_bits: int = 0) -> list[int]:
    """Build masks that include ``fixed_bits``, such that any ``radius`` other bits are all excluded by some mask."""
    vectors = range(1, 2 << radius)
    free_bits = [bit for bit in range(64) if not fixed_bits >> bit & 1]
    bit_values = [1 << bit if bit < 63 else -(1 << bit) for bit in free_bits]
    return [
        fixed_bits
        + sum(
            value
            for i, value in enumerate(bit_values)
            if (vectors[i % len(vectors)] & v).bit_count() % 2
        )
        for v in vectors
    ]


def spanning_edges(
    fingerprints_df: DataFrame, radius: int = 4, bucket_size: int = 1000
) -> DataFrame:
    """Return edges (a, b) with the same connected components as all pairs within Hamming distance ``radius``.

    The ``fingerprint`` values must be distinct. Buckets larger than about ``bucket_size`` are subdivided with a second
    set of covering masks over the bits on which their members may still differ. That leaves about 16 free bits, which
    caps a bucket at roughly 2^16 members regardless of skew. Hot buckets are detected by sampling, which does not
    affect the components. No bucket produces more edges than it has members.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"radius must be from 0 to {MAX_RADIUS}")
    masks = covering_masks(radius)
    bucket = col("fingerprint").bitwiseAND(col("mask")).alias("bucket")

    def assign_buckets(df: DataFrame) -> DataFrame:
        masked_df = df.withColumn("mask", explode(lit(masks).cast("array<bigint>")))
        return masked_df.select("fingerprint", "mask", bucket)

    fraction = sample_fraction(bucket_size)
    sample_counts_df = (
        assign_buckets(fingerprints_df.sample(fraction, seed=0))
        .groupBy("mask", "bucket")
        .count()
    )
    hot_buckets_df = materialize_hot_keys(
        sample_counts_df.filter(col("count") > fraction * bucket_size)
    )
    bucketed_df = assign_buckets(fingerprints_df)
    if hot_buckets_df is not None:
        refined_masks = [(mask, covering_masks(radius, mask)) for mask in masks]
        refined_masks = broadcast(
            create_small_dataframe(
                fingerprints_df.sparkSession,
                refined_masks,
                "mask bigint, finer array<bigint>",
            )
        )
        selected_masks = when(col("count").isNull(), array("mask")).otherwise(
            col("finer")
        )
        bucketed_df = lookup(bucketed_df, hot_buckets_df, ["mask", "bucket"]).join(
            refined_masks, "mask"
        )
        bucketed_df = bucketed_df.withColumn("mask", explode(selected_masks)).select(
            "fingerprint", "mask", bucket
        )

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = np.empty((3, 0), np.int64)
        for batch in batches:
            buffer = np.hstack(
                (buffer, [column.to_numpy() for column in batch.columns])
            )
            starts, lengths = find_runs(buffer[1], buffer[2])
            yield _build_bucket_edges(buffer[0, : starts[-1]], lengths[:-1], radius)
            buffer = buffer[:, starts[-1] :]
        yield _build_bucket_edges(buffer[0], np.array([buffer.shape[1]]), radius)

    sorted_df = bucketed_df.repartition("mask", "bucket").sortWithinPartitions(
        "bucket", "mask", "fingerprint"
    )
    return sorted_df.mapInArrow(generate_edges, "a bigint, b bigint")


def _build_bucket_edges(
    fingerprints: np.ndarray, bucket_sizes: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Link each fingerprint to its union-find root within its bucket, comparing pairs at increasing offsets."""
    bucket_end = np.cumsum(bucket_sizes)[parent_indices(bucket_sizes)]
    root = np.arange(len(fingerprints))
    indices, offset = root.copy(), 1
    while (indices := indices[indices + offset < bucket_end[indices]]).size:
        matches = indices[
            np.bitwise_count(
                (fingerprints[indices] ^ fingerprints[indices + offset]).view(np.uint64)
            )
            <= radius
        ]
        while (matches := matches[root[matches] != root[matches + offset]]).size:
            endpoint_roots = root[matches], root[matches + offset]
            root[np.maximum(*endpoint_roots)] = np.minimum(*endpoint_roots)
            while not np.array_equal(grandparent := root[root], root):
                root = grandparent
        offset += 1
    non_roots = np.flatnonzero(root != np.arange(len(fingerprints)))
    return pa.record_batch(
        {"a": fingerprints[non_roots], "b": fingerprints[root[non_roots]]}
    )


def _cluster_fingerprints(
    docs_df: DataFrame, shingle_words: int, radius: int
) -> tuple[DataFrame, DataFrame]:
    """Return (doc_id, key, fingerprint) for each row, and the first row and group of each distinct fingerprint."""
    use_small_batches(docs_df.sparkSession)
    fingerprint = simhash(text_bytes(), shingle_words).alias("fingerprint")
    fingerprints_df = materialize_to_parquet(
        docs_df.select(doc_id(), row_key().alias("key"), fingerprint), "simhashes"
    )
    first_row = F.min(
        struct(isnull("doc_id").alias("nameless"), "doc_id", "key")
    ).alias("first")
    distinct_df = materialize_to_parquet(
        fingerprints_df.groupBy("fingerprint").agg(first_row), "distinct-simhashes"
    )
    components_df = connected_components(
        spanning_edges(distinct_df.select("fingerprint"), radius).distinct()
    )
    groups_df = lookup(distinct_df, components_df, {"fingerprint": "node"})
    return fingerprints_df, groups_df.select(
        "fingerprint", "first", coalesce("component", "fingerprint").alias("group")
    )


def near_duplicate_groups(
    docs_df: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return each row's doc_id, fingerprint (bigint) and component_id, the smallest id in its connected component.

    Documents are linked if their fingerprints differ in at most ``radius`` bits, with no false negatives. Texts with no
    words have fingerprint 0 and are linked like any other. component_id is null if all ids in the group are null.
    """
    fingerprints_df, groups_df = _cluster_fingerprints(docs_df, shingle_words, radius)
    components_df = lookup(
        groups_df,
        groups_df.groupBy("group").agg(F.min("first.doc_id").alias("component_id")),
        ["group"],
        "inner",
    )
    labelled_df = salted_lookup(
        fingerprints_df,
        components_df.select("fingerprint", "component_id"),
        ["fingerprint"],
        "key",
        "inner",
    )
    return labelled_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all its columns, choosing the smallest id (nulls last)."""
    _, groups_df = _cluster_fingerprints(docs_df, shingle_words, radius)
    retained_keys_df = groups_df.groupBy("group").agg(
        F.min("first")["key"].alias("key")
    )
    # Rows with the same id and text are deduplicated before the shuffle, using the other columns as a tiebreaker.
    selected_row = min_by("row", to_json(col("row").dropFields("text"))).alias("row")
    deduplicated_df = (
        docs_df.select(row_key().alias("key"), struct("*").alias("row"))
        .groupBy("key")
        .agg(selected_row)
    )
    return deduplicated_df.join(retained_keys_df, "key", "left_semi").select("row.*")
