"""Pack documents into training sequences with a fixed mixture of sources.

Each source is a token queue scheduled by deficit round-robin (Shreedhar and Varghese, 1996). In every round a queue
receives a quantum equal to its share of one sequence, emits whole packets of tokens, and carries the remainder over
as its deficit. The output stream is split into sequences. After n rounds a queue has emitted floor(n * quantum)
packets, so each task can compute the deficits for any round independently, and the result matches a single pass over
the corpus.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    coalesce,
    col,
    desc,
    expr,
    length,
    lit,
    rpad,
    shiftright,
    when,
    xxhash64,
)

from stewardry.llm.arrays import (
    as_binary,
    split_batches_by_bytes,
    from_binary,
    offsets,
    parent_indices,
    concat_ranges,
    find_runs,
)
from stewardry.llm.corpus import (
    doc_id,
    shuffle_partitions,
    materialize_to_parquet,
    text_bytes,
    use_small_batches,
)
from stewardry.llm.running_sums import ROWS_PER_CHUNK, lot, with_exclusive_prefix_sum
from stewardry.llm.tokens import broadcast_encoder
from stewardry.operators.joins import lookup, materialize_hot_keys

# Deficits are fixed-point packet counts with this many fractional bits.
_DEFICIT_BITS = 20


class DeficitRoundRobin:
    """A deficit round-robin schedule for token queues with the given sizes and weights."""

    def __init__(
        self,
        sizes: Sequence[int],
        weights: Sequence[float],
        tokens_per_round: int,
        packet_tokens: int,
    ):
        self.packet_tokens = packet_tokens
        self.packet_cost = 1 << _DEFICIT_BITS
        quantum_per_weight = (
            tokens_per_round / packet_tokens * self.packet_cost / (sum(weights) or 1)
        )
        self.quanta = np.array(
            [max(1, round(weight * quantum_per_weight)) for weight in weights], np.int64
        )
        self._sizes = np.array(sizes, np.int64)
        self._rounds = self.round_of(np.arange(len(sizes)), self._sizes - 1) + 1

    def round_of(self, queue_ids: np.ndarray, queue_offsets: np.ndarray) -> np.ndarray:
        """Return the zero-based round in which the token at each queue offset is emitted."""
        return (
            (queue_offsets // self.packet_tokens + 1) * self.packet_cost - 1
        ) // self.quanta[queue_ids]

    def positions(self, queue_ids: np.ndarray, queue_offsets: np.ndarray) -> np.ndarray:
        """Return each token's output position: the number of tokens emitted before it across all queues."""
        rounds = self.round_of(queue_ids, queue_offsets)
        positions = queue_offsets.copy()
        for other_id, (size, quantum, num_rounds) in enumerate(
            zip(self._sizes, self.quanta, self._rounds)
        ):
            num_packets = (
                np.minimum(rounds + (other_id < queue_ids), num_rounds) * quantum
                >> _DEFICIT_BITS
            )
            positions += np.minimum(num_packets * self.packet_tokens, size) * (
                other_id != queue_ids
            )
        return positions


def pack_pieces(
    docs: DataFrame,
    vocabulary_path: str,
    end_id: int,
    sequence_tokens: int = 4096,
    weights: Mapping[str, float] | None = None,
    packet_tokens: int = 16,
    max_queues: int = 255,
) -> DataFrame:
    """Split documents into pieces and assign each piece to a sequence. Only the last sequence may be incomplete.

    Returns doc_id, source, doc_tokens, start (in the document), length, sequence_id, offset (in the sequence) and
    ids, as little-endian unsigned 32-bit integers. Each document is tokenised with the file at ``vocabulary_path`` and
    terminated with ``end_id``, so a null or empty text is one token. Each token belongs to exactly one piece.
    Duplicate rows are packed separately.

    ``weights`` maps sources to their share of a sequence, from 0 to 1. Other sources split the remainder in
    proportion to their size, so by default every sequence matches the corpus distribution. An exhausted queue's share
    is redistributed to the others. Null sources share a default queue with sources that are neither in ``weights``
    nor among the ``max_queues`` largest. Each sequence matches the target shares to within a few packets. Documents
    within a queue are ordered by hash, except that rows repeated more than ``ROWS_PER_CHUNK`` times come last.
    """
    weights = dict(weights or {})
    if (
        min(sequence_tokens, packet_tokens, *weights.values()) <= 0
        or sum(weights.values()) > 1.0001
    ):
        raise ValueError(
            "sizes and weights must be positive, and the weights add up to at most 1"
        )
    use_small_batches(docs.sparkSession)
    encoder, dtype = broadcast_encoder(docs.sparkSession, vocabulary_path, end_id)

    @arrow_udf("binary")
    def tokenize(texts: pa.Array) -> pa.Array:
        return pa.array(encoder.value.encode(texts, end_id), pa.binary())

    sort_key = xxhash64(doc_id(), text_bytes()).alias("turn")
    encoded_df = docs.select(
        doc_id(),
        col("source").cast("string"),
        sort_key,
        tokenize(text_bytes()).alias("ids"),
    )
    doc_tokens = (length("ids") / dtype.itemsize).cast("bigint")
    encoded_df = materialize_to_parquet(
        encoded_df.withColumns({"doc_tokens": doc_tokens, "lot": lot()}), "tokens"
    )
    sources, queue_sizes, queue_weights = _plan_source_queues(
        encoded_df, weights, max_queues
    )
    schedule = DeficitRoundRobin(
        queue_sizes, queue_weights, sequence_tokens, packet_tokens
    )

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "ids"):
            queue_ids, queue_offsets, doc_lengths = (
                batch[name].to_numpy() for name in ("queue", "place", "doc_tokens")
            )
            row_idx, starts, lengths, positions = _pieces(
                schedule, queue_ids, queue_offsets, doc_lengths, sequence_tokens
            )
            ids = as_binary(
                from_binary(batch["ids"], dtype)[0].astype("<u4"), offsets(lengths)
            )
            yield pa.record_batch(
                {
                    name: batch[name].take(row_idx)
                    for name in ("doc_id", "source", "doc_tokens")
                }
                | {"start": starts, "length": lengths}
                | {
                    "sequence_id": positions // sequence_tokens,
                    "offset": positions % sequence_tokens,
                    "ids": ids,
                }
            )

    return _with_queue_positions(encoded_df, sources).mapInArrow(
        split_documents,
        "doc_id bigint, source string, doc_tokens bigint, start bigint, length bigint, sequence_id bigint, "
        "offset bigint, ids binary",
    )


def _plan_source_queues(
    encoded_df: DataFrame, weights: dict[str, float], max_queues: int
) -> tuple[list[str], list[int], list[float]]:
    """Return the sources with dedicated queues, and the sizes and weights of all queues, default queue first."""
    totals_df = (
        encoded_df.groupBy("source").agg(F.sum("doc_tokens").alias("tokens")).dropna()
    )
    ranked_df = totals_df.orderBy(
        col("source").isin(list(weights)).desc(), desc("tokens"), "source"
    )
    dedicated_sizes = dict(sorted(ranked_df.take(max(max_queues, len(weights)))))
    (total_tokens,) = encoded_df.agg(coalesce(F.sum("doc_tokens"), lit(0))).first()
    sizes = {None: total_tokens - sum(dedicated_sizes.values()), **dedicated_sizes}
    unweighted_tokens = sum(
        size for source, size in sizes.items() if source not in weights
    )
    weight_per_token = max(0.0, 1 - sum(weights.values())) / max(unweighted_tokens, 1)
    return (
        list(dedicated_sizes),
        list(sizes.values()),
        [
            weights.get(source, size * weight_per_token)
            for source, size in sizes.items()
        ],
    )


def _with_queue_positions(encoded_df: DataFrame, sources: list[str]) -> DataFrame:
    """Add each document's ``queue`` and its token offset in that queue (``place``).

    Each queue's prefix sum is distributed over many slices, regardless of the queue's size.
    """
    slice_bits = (4 * shuffle_partitions(encoded_df.sparkSession)).bit_length()
    queue_id = coalesce(
        array_position(lit(sources).cast("array<string>"), col("source")), lit(0)
    )
    sliced_df = encoded_df.withColumns(
        {"queue": queue_id, "slice": shiftright("turn", 64 - slice_bits)}
    )
    slice_cols = ["slice"]
    hot_keys_df = materialize_hot_keys(
        encoded_df.groupBy("turn").count().filter(col("count") > ROWS_PER_CHUNK)
    )
    if hot_keys_df is not None:
        # Duplicate rows share a sort key, so give each chunk of them its own slice to avoid skew.
        is_hot_key = col("count").isNotNull()
        slice_cols = ["crowded", "slice", "lot"]
        hot_slice = when(is_hot_key, col("turn"))
        hot_chunk = when(is_hot_key, col("lot"))
        sliced_df = lookup(sliced_df, hot_keys_df, ["turn"]).withColumns(
            {
                "crowded": is_hot_key,
                "slice": hot_slice.otherwise(col("slice")),
                "lot": hot_chunk.otherwise(0),
            }
        )
    return with_exclusive_prefix_sum(
        sliced_df, "place", col("doc_tokens"), "queue", slice_cols, ["turn", "doc_id"]
    )


def _pieces(
    schedule: DeficitRoundRobin,
    queue_ids: np.ndarray,
    queue_offsets: np.ndarray,
    doc_lengths: np.ndarray,
    sequence_tokens: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Split documents at queue switches and sequence boundaries. Return (row, start, length, position) arrays."""
    row_idx, packet_starts, lengths = _split_intervals(
        queue_offsets, doc_lengths, schedule.packet_tokens
    )
    round_starts, _ = find_runs(
        row_idx, schedule.round_of(queue_ids[row_idx], packet_starts)
    )
    row_idx = row_idx[round_starts]
    packet_starts = packet_starts[round_starts]
    lengths = np.add.reduceat(lengths, round_starts)
    positions = schedule.positions(queue_ids[row_idx], packet_starts)
    shifts = positions - (packet_starts - queue_offsets[row_idx])
    run_starts, _ = find_runs(row_idx, shifts)
    run_idx, positions, lengths = _split_intervals(
        positions[run_starts], np.add.reduceat(lengths, run_starts), sequence_tokens
    )
    return (
        row_idx[run_starts][run_idx],
        positions - shifts[run_starts][run_idx],
        lengths,
        positions,
    )


def _split_intervals(
    starts: np.ndarray, lengths: np.ndarray, step: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split intervals at multiples of ``step``. Return each part's parent interval index, start and length."""
    part_counts = (starts + lengths - 1) // step - starts // step + 1
    parent_idx = parent_indices(part_counts)
    aligned_starts = concat_ranges(starts // step, part_counts) * step
    part_starts = np.maximum(aligned_starts, starts[parent_idx])
    return (
        parent_idx,
        part_starts,
        np.minimum(aligned_starts + step, (starts + lengths)[parent_idx]) - part_starts,
    )


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, sequence_tokens: int = 4096
) -> DataFrame:
    """Concatenate pieces into (sequence_id, n_tokens, ids), padding with ``pad_id`` after the first n_tokens ids."""
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
    )
    return sequences_df.withColumn(
        "ids", rpad("ids", 4 * sequence_tokens, lit(pad_id.to_bytes(4, "little")))
    )
