"""Document scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of a uniform distribution and the maximum-likelihood estimates of each order. The
weights are bucketed by the longest context seen in training and the logarithm of its count. They are fitted by
expectation-maximisation on held-out counts, leaving out one training document at a time.

The model holds every n-gram in the corpus, so it is never collected to the driver. Documents are stored in blocks.
Each block sends count requests to shards partitioned by hash range, listing its distinct n-grams as 62-bit hashes
with their local counts. Each shard sums the counts and responds with the totals in request order. A block sends each
n-gram only once, regardless of its frequency. If there are too many blocks for one shard to handle, requests are
pre-aggregated in an intermediate stage of relays.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, pmod, xxhash64

from stewardry.llm.arrays import (
    GOLDEN_RATIO_64,
    as_binary,
    split_batches_by_bytes,
    from_binary,
    offsets,
    parent_indices,
    compress_uint32,
    find_runs,
    sort_with_indices,
    decompress_uint32,
)
from stewardry.llm.corpus import (
    doc_id,
    shuffle_partitions,
    materialize_to_parquet,
    text_bytes,
    use_small_batches,
)

MAX_ORDER = 3
NGRAMS_PER_SHARD = 1_000_000

# The most frequent n-grams are hot keys requested by every block, so limit the fan-in to about this many blocks.
BLOCKS_PER_RELAY = 1_000_000

# Process shards and blocks in this many sequential waves, so shuffle files hold only 1/WAVES of the n-grams at a time.
WAVES = 3

_BUCKETS_PER_ORDER = 64

# To fit the weights, the ratios between a token's estimates are quantised to half powers of two, down to 2^-15.
# This reduces any corpus to a histogram of bounded size. The last level represents an estimate of zero.
_LEVELS = 32

_COUNT_REQUEST_SCHEMA = "block bigint, shard int, ngrams binary, counts binary"
_COUNT_RESPONSE_SCHEMA = (
    "block bigint, shard int, counts binary, distinct_tokens bigint"
)


@dataclass(frozen=True)
class _Block:
    """A batch of documents stored as a flat array of word hashes, with an end token after each document."""

    doc_ids: pa.Array
    trains: np.ndarray
    lengths: np.ndarray
    words: np.ndarray

    @classmethod
    def read(cls, rows: pa.Table | pa.RecordBatch, row_idx: int = 0) -> "_Block":
        doc_ids, is_training, lengths = (
            rows[name][row_idx].values for name in ("doc_ids", "trains", "lengths")
        )
        words = np.frombuffer(rows["vocabulary"][row_idx].as_py(), "<u8")[
            decompress_uint32(rows["words"][row_idx].as_py())
        ]
        return cls(
            doc_ids,
            is_training.to_numpy(zero_copy_only=False),
            lengths.to_numpy(),
            words,
        )

    @property
    def starts(self) -> np.ndarray:
        return offsets(self.lengths)[:-1]

    def ngrams(self, order: int) -> np.ndarray:
        """Hash the n-grams ending at each token. Row n - 1 holds order n, with n in each hash's two low bits."""
        hashes = np.tile(self.words, (order, 1))
        for n in range(1, order):
            context = np.roll(hashes[n - 1], 1)
            context[self.starts] = n
            hashes[n] += (context ^ context >> np.uint64(31)) * GOLDEN_RATIO_64
        hashes &= ~np.uint64(3)
        hashes |= np.arange(1, order + 1, dtype=np.uint64)[:, None]
        return hashes


@dataclass(frozen=True)
class _Totals:
    order: int
    documents: int
    tokens: int
    distinct_tokens: int

    def estimates(
        self, block: _Block, counts: np.ndarray, deleted: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute each token's bucket and its uniform and maximum-likelihood estimates from its n-gram counts.

        If ``deleted`` is true, the counts exclude the token's own document, and the totals are adjusted to match.
        """
        context_counts = np.empty_like(counts)
        context_counts[0] = self.tokens - deleted * np.repeat(
            block.lengths, block.lengths
        )
        context_counts[1:] = np.roll(counts[:-1], 1, axis=1)
        context_counts[1:, block.starts] = self.documents - deleted
        seen_orders = (context_counts > 0).sum(axis=0)
        longest_context_counts = np.take_along_axis(
            context_counts, np.maximum(seen_orders - 1, 0)[None], axis=0
        )[0]
        buckets = seen_orders * _BUCKETS_PER_ORDER + np.frexp(longest_context_counts)[1]
        uniform = np.full(counts.shape[1], 1 / (self.distinct_tokens + 1))
        return buckets, np.vstack((uniform, counts / np.maximum(context_counts, 1)))


class InterpolatedModel:
    """An n-gram model that trains on the rows of ``docs`` where ``trains`` is true and can score all rows.

    Text is ASCII lower-cased, split on ASCII whitespace and terminated with an end token. A null or empty text has
    only the end token. Duplicate rows are counted each time. Unknown words share one extra vocabulary entry.
    ``weights`` has one row per bucket: the weight of the uniform distribution, followed by that of each order.
    """

    def __init__(self, docs: DataFrame, trains: Column, order: int = MAX_ORDER):
        if not 1 <= order <= MAX_ORDER:
            raise ValueError(f"order must be from 1 to {MAX_ORDER}")
        spark = docs.sparkSession
        use_small_batches(spark)
        self._blocks = materialize_to_parquet(
            _encode_blocks(docs, coalesce(trains, lit(False))), "word-blocks"
        )
        stats = self._blocks.agg(
            count("*"), *map(F.sum, ("tokens", "train_documents", "train_tokens"))
        ).first()
        num_blocks, num_tokens, num_train_docs, num_train_tokens = (
            value or 0 for value in stats
        )
        self._count_type = np.dtype("<u4" if num_train_tokens < 1 << 32 else "<u8")

        num_shards = WAVES * max(
            shuffle_partitions(spark),
            -(-order * num_tokens // (WAVES * NGRAMS_PER_SHARD)),
        )
        request_dfs = (
            _build_count_requests(
                self._blocks, order, wave, num_shards, self._count_type
            )
            for wave in range(WAVES)
        )
        num_relays = -(-num_blocks // BLOCKS_PER_RELAY)
        build_responses = (
            partial(_relayed_count_responses, relays=num_relays)
            if num_relays > 1
            else _answers
        )
        self._answers = _materialize_sequentially(
            (build_responses(df, self._count_type) for df in request_dfs),
            "ngram-counts",
        )
        (distinct_tokens,) = self._answers.groupBy().sum("distinct_tokens").first()
        self._totals = _Totals(
            order, num_train_docs, num_train_tokens, distinct_tokens or 0
        )
        self.weights = self._learn_weights()

    def _per_block(
        self, func: Callable[..., pa.Table], schema: str
    ) -> Iterator[DataFrame]:
        """Apply ``func(totals, block, n-gram ids, counts by id)`` to each block, yielding one DataFrame per wave."""
        totals = self._totals
        count_type = self._count_type

        def process_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
            block = _Block.read(rows)
            _, ids = np.unique(block.ngrams(totals.order).ravel(), return_inverse=True)
            counts, _ = from_binary(responses.sort_by("shard")["counts"], count_type)
            return func(
                totals, block, ids.reshape(totals.order, -1), counts.astype(np.int64)
            )

        for wave in range(WAVES):
            in_wave = pmod(xxhash64("block"), lit(WAVES)) == wave
            grouped_blocks, grouped_responses = (
                df.filter(in_wave).groupBy("block")
                for df in (self._blocks, self._answers)
            )
            yield grouped_blocks.cogroup(grouped_responses).applyInArrow(
                process_block, schema
            )

    def _learn_weights(self) -> np.ndarray:
        def sum_by_cell(df: DataFrame) -> DataFrame:
            return df.groupBy("cell").agg(F.sum("tokens").alias("tokens"))

        histogram_dfs = map(
            sum_by_cell,
            self._per_block(_held_out_histogram, "cell bigint, tokens bigint"),
        )
        histogram = (
            sum_by_cell(_materialize_sequentially(histogram_dfs, "histogram"))
            .toArrow()
            .sort_by("cell")
        )
        cells, token_counts = (column.to_numpy() for column in histogram.columns)
        buckets, *levels = np.unravel_index(cells, _histogram_shape(self._totals.order))
        estimates = np.where(
            np.array(levels) == _LEVELS - 1, 0, 0.5 ** (np.array(levels) / 2)
        )
        return fit_mixture_weights(buckets, estimates, token_counts)

    def scores(self) -> DataFrame:
        """Return doc_id, trains, n_tokens, n_known (seen in training), train_tokens and two scores for each row.

        ``score`` is the log10 probability under this model, and ``unigram_score`` under a unigram model with add-one
        smoothing. Both are 0 if there are no training rows, since every token then maps to the single unknown word.
        """
        score_dfs = self._per_block(
            partial(_score, weights=self.weights),
            "doc_id bigint, trains boolean, n_tokens bigint, n_known bigint, unigram_score double, score double",
        )
        combined_df = _materialize_sequentially(
            (df.hint("rebalance") for df in score_dfs), "scores"
        )
        return combined_df.withColumn(
            "train_tokens", lit(self._totals.tokens).cast("bigint")
        )


def fit_mixture_weights(
    buckets: np.ndarray, estimates: np.ndarray, tokens: np.ndarray, steps: int = 200
) -> np.ndarray:
    """Fit per-bucket mixture weights by expectation-maximisation.

    ``tokens`` holds the size of each group of tokens sharing a bucket and a column of ``estimates``. An order whose
    context is unseen in a bucket gets zero weight there. Every other component gets a pseudocount of one to avoid
    zero probabilities.
    """
    num_components = len(estimates)
    is_active = (
        np.arange(num_components)
        <= np.arange(num_components * _BUCKETS_PER_ORDER)[:, None] // _BUCKETS_PER_ORDER
    )
    weights = is_active / is_active.sum(axis=1, keepdims=True)
    for _ in range(steps):
        responsibilities = weights[buckets].T * estimates
        responsibilities *= tokens / responsibilities.sum(axis=0)
        smoothed_counts = is_active + np.column_stack(
            [np.bincount(buckets, row, len(weights)) for row in responsibilities]
        )
        prev_weights, weights = weights, smoothed_counts / smoothed_counts.sum(
            axis=1, keepdims=True
        )
        if np.abs(weights - prev_weights).max() < 1e-5:
            break
    return weights


def _materialize_sequentially(dfs: Iterable[DataFrame], label: str) -> DataFrame:
    return reduce(
        DataFrame.unionByName, [materialize_to_parquet(df, label) for df in dfs]
    )


def _encode_blocks(docs: DataFrame, trains: Column) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_idx, batch in enumerate(split_batches_by_bytes(batches, "data")):
            word_lists = pc.ascii_split_whitespace(
                pc.ascii_lower(batch["data"].view(pa.string()))
            )
            words = word_lists.flatten().view(pa.binary())
            is_word = pc.binary_length(words).to_numpy() > 0
            doc_ends = offsets(is_word)[word_lists.offsets.to_numpy()[1:]]
            words = words.dictionary_encode()
            # Index 0 is the end token. It is represented by a space, which cannot occur in a word.
            vocabulary = [b" ", *words.dictionary.to_numpy(zero_copy_only=False)]
            lengths = np.diff(doc_ends, prepend=0) + 1
            is_training = batch["trains"].to_numpy(zero_copy_only=False)
            block = {
                "block": TaskContext.get().partitionId() << 32 | batch_idx,
                "trains": is_training,
                "lengths": lengths,
                "vocabulary": np.fromiter(
                    map(xxhash.xxh3_64_intdigest, vocabulary), "<u8"
                ).tobytes(),
                "words": compress_uint32(
                    np.insert(words.indices.to_numpy()[is_word] + 1, doc_ends, 0)
                ),
                "tokens": lengths.sum(),
                "train_documents": is_training.sum(),
                "train_tokens": lengths[is_training].sum(),
            }
            doc_ids = pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"])
            yield pa.record_batch(
                {"doc_ids": doc_ids} | {name: [value] for name, value in block.items()}
            )

    return docs.select(
        doc_id(), trains.alias("trains"), text_bytes().alias("data")
    ).mapInArrow(
        encode,
        "doc_ids array<bigint>, block bigint, trains array<boolean>, lengths array<bigint>, vocabulary binary, "
        "words binary, tokens bigint, train_documents bigint, train_tokens bigint",
    )


def _build_count_requests(
    blocks_df: DataFrame, order: int, wave: int, num_shards: int, count_type: np.dtype
) -> DataFrame:
    """Build one request per block and shard in a wave, with the block's distinct n-grams and their training counts."""

    def get_shard_ids(ngrams: np.ndarray) -> np.ndarray:
        return (
            (ngrams >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)
        ).astype(np.int32)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, block_id in enumerate(batch["block"].to_pylist()):
                block = _Block.read(batch, row_idx)
                ngrams = block.ngrams(order).ravel()
                in_wave = np.flatnonzero(
                    get_shard_ids(ngrams) // (num_shards // WAVES) == wave
                )
                ngrams, ids = np.unique(ngrams[in_wave], return_inverse=True)
                counts = np.bincount(
                    ids, np.tile(np.repeat(block.trains, block.lengths), order)[in_wave]
                )
                starts, lengths = find_runs(get_shard_ids(ngrams))
                yield pa.record_batch(
                    {
                        "block": np.full(len(starts), block_id),
                        "shard": get_shard_ids(ngrams[starts]),
                        "ngrams": as_binary(ngrams, offsets(lengths)),
                        "counts": as_binary(
                            counts.astype(count_type), offsets(lengths)
                        ),
                    }
                )

    return blocks_df.mapInArrow(build_requests, _COUNT_REQUEST_SCHEMA)


class _RequestBatch:
    """A batch of count requests for one shard, aggregated into sorted distinct ``ngrams`` and summed ``counts``."""

    def __init__(self, requests: pa.Table, count_type: np.dtype):
        self._asked = requests
        ngrams, self._bounds = from_binary(requests["ngrams"], "<u8")
        self.ngrams, self._ids = np.unique(ngrams, return_inverse=True)
        self.counts = np.bincount(
            self._ids, from_binary(requests["counts"], count_type)[0]
        ).astype(count_type)

    def answered(self, totals: np.ndarray, distinct_tokens: int) -> pa.Table:
        """Build a response with the n-gram totals for each request. Only the first row carries ``distinct_tokens``."""
        distinct_counts = np.zeros(len(self._asked), np.int64)
        distinct_counts[0] = distinct_tokens
        counts = as_binary(totals[self._ids], self._bounds)
        request_keys = {name: self._asked[name] for name in ("block", "shard")}
        return pa.table(
            request_keys | {"counts": counts, "distinct_tokens": distinct_counts}
        )


def _answers(questions: DataFrame, count_type: np.dtype) -> DataFrame:
    """Replace each request's local counts with global totals. A shard's first row also holds its vocabulary size."""

    def aggregate_shard(requests: pa.Table) -> pa.Table:
        batch = _RequestBatch(requests, count_type)
        return batch.answered(
            batch.counts,
            np.count_nonzero(batch.counts[batch.ngrams & np.uint64(3) == 1]),
        )

    by_shard = questions.repartitionById(
        shuffle_partitions(questions.sparkSession), "shard"
    ).groupBy("shard")
    return by_shard.applyInArrow(aggregate_shard, _COUNT_RESPONSE_SCHEMA)


def _relayed_count_responses(
    questions: DataFrame, count_type: np.dtype, relays: int
) -> DataFrame:
    """Compute ``_answers`` in two stages: each relay merges its blocks' requests, then fans the totals back out."""

    def merge_requests(requests: pa.Table) -> pa.Table:
        batch = _RequestBatch(requests, count_type)
        merged = {
            "ngrams": [batch.ngrams.tobytes()],
            "counts": [batch.counts.tobytes()],
        }
        return pa.table(
            {"block": requests["relay"][:1], "shard": requests["shard"][:1]} | merged
        )

    def fan_out_response(requests: pa.Table, response: pa.Table) -> pa.Table:
        totals, _ = from_binary(response["counts"], count_type)
        return _RequestBatch(requests, count_type).answered(
            totals, response["distinct_tokens"][0].as_py()
        )

    by_relay = questions.withColumn(
        "relay", pmod(xxhash64("block"), lit(relays))
    ).groupBy("relay", "shard")
    responses_df = _answers(
        by_relay.applyInArrow(merge_requests, _COUNT_REQUEST_SCHEMA), count_type
    ).withColumnRenamed("block", "relay")
    return by_relay.cogroup(
        materialize_to_parquet(responses_df, "relay-counts").groupBy("relay", "shard")
    ).applyInArrow(fan_out_response, _COUNT_RESPONSE_SCHEMA)


def _histogram_shape(order: int) -> tuple[int, ...]:
    return ((order + 1) * _BUCKETS_PER_ORDER, *[_LEVELS] * (order + 1))


def _held_out_histogram(
    totals: _Totals, block: _Block, ids: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Build a histogram of the training tokens' estimates, using leave-one-document-out counts."""
    counts = counts[ids]
    doc_idx = parent_indices(block.lengths)
    for row_ids, row_counts in zip(ids, counts):
        sorted_ids, positions = sort_with_indices(row_ids)
        _, in_doc_counts = find_runs(sorted_ids, doc_idx[positions])
        row_counts[positions] -= np.repeat(in_doc_counts, in_doc_counts)
    buckets, estimates = totals.estimates(block, counts, deleted=True)
    train_idx = np.flatnonzero(block.trains[doc_idx])
    estimates = estimates.astype(np.float32).take(train_idx, axis=1)
    ratios = np.maximum(estimates / estimates.max(axis=0), 0.5 ** (_LEVELS / 2 - 1))
    levels = np.rint(-2 * np.log2(ratios)).astype(np.int8) + (estimates == 0)
    cells = np.ravel_multi_index(
        (buckets[train_idx], *levels), _histogram_shape(totals.order)
    )
    return pa.table(list(np.unique(cells, return_counts=True)), ["cell", "tokens"])


def _score(
    totals: _Totals,
    block: _Block,
    ids: np.ndarray,
    counts: np.ndarray,
    weights: np.ndarray,
) -> pa.Table:
    counts = counts[ids]
    buckets, estimates = totals.estimates(block, counts, deleted=False)
    unigram_probs = (counts[0] + 1) / (totals.tokens + totals.distinct_tokens + 1)
    interpolated_probs = sum(
        weight[buckets] * estimate for weight, estimate in zip(weights.T, estimates)
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "trains": block.trains,
            "n_tokens": block.lengths,
            "n_known": np.add.reduceat(counts[0] > 0, block.starts, dtype=np.int64),
            "unigram_score": np.add.reduceat(np.log10(unigram_probs), block.starts),
            "score": np.add.reduceat(np.log10(interpolated_probs), block.starts),
        }
    )
