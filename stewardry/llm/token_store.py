"""Store a corpus as a single stream of token ids, in grammar-compressed shards that support random access.

A store is a directory of Parquet files with one row per shard. Each shard holds whole documents, and documents are
sorted by ascending id across all shards. The columns are:

- ``part``, ``part_offset``: the partition that wrote the shard, and the shard's token offset within that partition.
- ``n_tokens``, ``doc_ids``, ``doc_tokens``: the total token count, document ids and per-document token counts.
- ``grammars``: the shard's Re-Pair grammar, or several consecutive ones if a document far exceeds the target shard
  size. Each has ``n_tokens``, ``terminals`` and the arrays ``rules`` (two values per rule), ``expansion_lengths`` and
  ``symbols``. Each array is stored as a zstd frame of the four byte planes of its uint32 values.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from stewardry.llm.arrays import (
    as_binary,
    split_batches_by_bytes,
    offsets,
    compress_uint32,
    decompress_uint32,
)
from stewardry.llm.corpus import doc_id, text_bytes, use_small_batches
from stewardry.llm.grammar import Grammar, re_pair
from stewardry.llm.tokens import broadcast_encoder

_ARRAY_FIELDS = ("rules", "expansion_lengths", "symbols")
_GRAMMAR_TYPE = pa.struct(
    {"n_tokens": pa.int64(), "terminals": pa.int64()}
    | dict.fromkeys(_ARRAY_FIELDS, pa.binary())
)
SHARD_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "part_offset": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_tokens": pa.list_(pa.int64()),
        "grammars": pa.list_(_GRAMMAR_TYPE),
    }
)


def _compress_tokens(token_ids: np.ndarray) -> tuple:
    grammar = re_pair(token_ids)
    return (
        len(token_ids),
        grammar.terminals,
        *(compress_uint32(getattr(grammar, name)) for name in _ARRAY_FIELDS),
    )


def _decompress_range(shard: dict, start: int, stop: int) -> np.ndarray:
    """Decompress a shard's token ids in the range [start, stop), which must overlap the shard."""
    blocks = []
    for compressed in shard["grammars"]:
        if start < compressed["n_tokens"] and stop > 0:
            rules, lengths, symbols = (
                decompress_uint32(compressed[name]) for name in _ARRAY_FIELDS
            )
            grammar = Grammar(
                compressed["terminals"], rules.reshape(-1, 2), lengths, symbols
            )
            blocks.append(grammar.decode(max(start, 0), stop))
        start = start - compressed["n_tokens"]
        stop = stop - compressed["n_tokens"]
    return np.concatenate(blocks)


def write_tokens(
    docs_df: DataFrame,
    path: str,
    vocabulary_path: str,
    end_id: int,
    shard_tokens: int = 1 << 17,
) -> None:
    """Tokenize each text with the given vocabulary file, append ``end_id``, and write a new store to ``path``.

    A null or empty text is encoded as just ``end_id``. Null document ids sort first, and rows with the same id are
    ordered by a hash of their text. A shard is flushed after the document that brings it to at least ``shard_tokens``.
    """
    use_small_batches(docs_df.sparkSession)
    encoder, dtype = broadcast_encoder(docs_df.sparkSession, vocabulary_path, end_id)

    def build_shard(
        documents: list[tuple[int | None, bytes]], part_offset: int
    ) -> pa.RecordBatch:
        doc_ids, encoded = zip(*documents)
        token_counts = [len(token_bytes) // dtype.itemsize for token_bytes in encoded]
        token_ids = np.frombuffer(b"".join(encoded), dtype)
        grammars = [
            _compress_tokens(block)
            for block in np.array_split(
                token_ids, max(1, len(token_ids) // shard_tokens)
            )
        ]
        row = (
            TaskContext.get().partitionId(),
            part_offset,
            len(token_ids),
            doc_ids,
            token_counts,
            grammars,
        )
        return pa.record_batch([[value] for value in row], SHARD_SCHEMA)

    def generate_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, tokens_written, tokens_seen = [], 0, 0
        for batch in split_batches_by_bytes(batches, "data"):
            for document in zip(
                batch["doc_id"].to_pylist(), encoder.value.encode(batch["data"], end_id)
            ):
                documents.append(document)
                tokens_seen += len(document[1]) // dtype.itemsize
                if tokens_seen - tokens_written >= shard_tokens:
                    yield build_shard(documents, tokens_written)
                    documents, tokens_written = [], tokens_seen
        if documents:
            yield build_shard(documents, tokens_written)

    # The input partition id lets range partitioning split a run of duplicate rows, and is stable across task retries.
    texts_df = docs_df.select(
        doc_id(), text_bytes().alias("data"), spark_partition_id().alias("origin")
    )
    sort_keys = col("doc_id"), xxhash64("data"), col("origin")
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    # Small row groups let a reader skip to the shards that it needs.
    options = {
        "compression": "none",
        "parquet.enable.dictionary": "false",
        "parquet.block.size": 8 << 20,
    }
    sorted_df.mapInArrow(
        generate_shards, from_arrow_schema(SHARD_SCHEMA)
    ).write.options(**options).parquet(path)


def _open_store(spark: SparkSession, path: str) -> tuple[DataFrame, dict[int, range]]:
    """Return a store's shards and the global token range of each part. There is one part per writer task."""
    use_small_batches(spark)
    shards_df = spark.read.schema(from_arrow_schema(SHARD_SCHEMA)).parquet(path)
    sizes = dict(sorted(shards_df.groupBy("part").sum("n_tokens").collect()))
    return shards_df, {
        part: range(end - sizes[part], end)
        for part, end in zip(sizes, accumulate(sizes.values()))
    }


def _iter_shards_with_offsets(
    batches: Iterator[pa.RecordBatch], part_ranges: dict[int, range]
) -> Iterator[tuple[dict, int]]:
    """Yield each shard with its global token offset."""
    for batch in batches:
        for shard in batch.to_pylist():
            yield shard, part_ranges[shard["part"]].start + shard["part_offset"]


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: doc_id, start (global token offset), n_tokens and ids (32-bit little-endian)."""
    shards_df, part_ranges = _open_store(spark, path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_offset in _iter_shards_with_offsets(batches, part_ranges):
            doc_offsets = offsets(shard["doc_tokens"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                    "start": shard_offset + doc_offsets[:-1],
                    "n_tokens": np.diff(doc_offsets),
                    "ids": as_binary(
                        _decompress_range(shard, 0, doc_offsets[-1]), doc_offsets
                    ),
                }
            )

    return shards_df.mapInArrow(
        decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the token ids in the range [start, stop), as one row (start, ids) per overlapping shard."""
    shards_df, part_ranges = _open_store(spark, path)
    overlapping_parts = [
        part
        for part, span in part_ranges.items()
        if max(start, span.start) < min(stop, span.stop)
    ]
    part = col("part")
    offset = col("part_offset")
    shard_filter = lit(False)
    if overlapping_parts:
        first_part = overlapping_parts[0]
        last_part = overlapping_parts[-1]
        ends_after_start = (part > first_part) | (
            offset + col("n_tokens") > start - part_ranges[first_part].start
        )
        starts_before_stop = (part < last_part) | (
            offset < stop - part_ranges[last_part].start
        )
        shard_filter = (
            part.between(first_part, last_part) & ends_after_start & starts_before_stop
        )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_offset in _iter_shards_with_offsets(batches, part_ranges):
            token_ids = _decompress_range(
                shard, start - shard_offset, stop - shard_offset
            )
            yield pa.record_batch(
                {"start": [max(start, shard_offset)], "ids": [token_ids.tobytes()]}
            )

    return shards_df.where(shard_filter).mapInArrow(decode, "start bigint, ids binary")
