"""Benchmark decontamination: find training documents that contain test set items.

Items are split into chunks and indexed with BM25. Each document is split into overlapping passages, so that any copy
of a chunk is fully contained in one passage. Each passage is a query that retrieves all chunks above a threshold.
Each retrieved item is then verified by matching n-grams of its question and answer in and around those passages.

The index is broadcast, so documents are never shuffled. A test set that is too large for one index is sharded
across several, and the documents are scanned once per shard.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    arrow_udf,
    ceil,
    col,
    concat,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    split,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from stewardry.llm.arrays import (
    GOLDEN_RATIO_64,
    CharacterFilter,
    decode_utf8,
    offsets,
    parent_indices,
    concat_ranges,
    find_runs,
    slices,
)
from stewardry.llm.bm25 import Bm25Index
from stewardry.llm.corpus import (
    doc_id,
    unused_column_name,
    shared,
    materialize_to_parquet,
    text_bytes,
    text_or_empty,
    use_small_batches,
)

MEASURES = ("score", "question_overlap", "answer_overlap")

_LEAKS_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64()} | dict.fromkeys(MEASURES, pa.float64()))
)
_BYTES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for detecting an item in a document. Words are alphanumeric runs, compared case-insensitively.

    A chunk of at most ``chunk_words`` words is retrieved if its normalised BM25 score reaches ``min_score``. An item
    word is matched if it is in an n-gram of ``run_words`` words that also occurs in the passages. An item has leaked if
    at least ``min_overlap`` of its question or full text is matched, with at least ``min_words`` (or all) of its words
    matched; or if ``excerpt_words`` consecutive words are matched. Items shorter than one n-gram are inconclusive and
    never flagged. Each index shard holds about ``index_bytes`` of item text.
    """

    chunk_words: int = 16
    min_score: float = 0.4
    run_words: int = 4
    min_overlap: float = 0.5
    min_words: int = 8
    excerpt_words: int = 13
    index_bytes: int = 8 << 20


def split_completion(items: DataFrame, answer_fraction: float = 0.25) -> DataFrame:
    """Split completion items (item_id, text): the trailing words become the ``answer`` and the rest the ``question``."""
    words = array_remove(split(text_or_empty(), r"\s+"), "")
    question_length = ceil(size(words) * (1 - answer_fraction)).cast("int")
    parts = {
        "question": F.slice(words, 1, question_length),
        "answer": F.slice(words, question_length + 1, size(words)),
    }
    return items.select(
        "item_id", *(array_join(part, " ").alias(name) for name, part in parts.items())
    )


def _tokenize_words(
    texts: Sequence[str], char_filter: CharacterFilter
) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts and return the flattened words and the word count of each text."""
    normalized = [
        char_filter(text.casefold()).tobytes().decode("utf-32-le").strip()
        for text in texts
    ]
    word_lists = pc.ascii_split_whitespace(
        pa.array([text or None for text in normalized], pa.string())
    )
    return word_lists.flatten(), word_lists.value_lengths().fill_null(
        0
    ).to_numpy().astype(np.int64)


def _ngram_hashes(terms: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram of ``ngram_size`` terms."""
    num_ngrams = max(0, len(terms) - ngram_size + 1)
    hashes = np.zeros(num_ngrams, np.uint64)
    for shift in range(ngram_size):
        hashes = (hashes ^ hashes >> np.uint64(31)) * GOLDEN_RATIO_64 + terms[
            shift : shift + num_ngrams
        ].view(np.uint64)
    return hashes


class ItemIndex:
    """A search index over test set items, given as (item_id, question, answer) tuples."""

    def __init__(
        self, items: Sequence[tuple[int | None, str, str]], rules: LeakCriteria
    ):
        self._rules = rules
        self._ids = [item[0] for item in items]
        words, part_lengths = _tokenize_words(
            [part for item in items for part in item[1:]], CharacterFilter(str.isalnum)
        )
        words = words.dictionary_encode()
        self._vocabulary = words.dictionary
        self._terms = words.indices.to_numpy().astype(np.int64)
        self._question_lengths = part_lengths[::2]
        lengths = part_lengths[::2] + part_lengths[1::2]
        self._bounds = offsets(lengths)
        chunk_counts = -(-lengths // rules.chunk_words)
        self._item_of_chunk = item = parent_indices(chunk_counts)
        chunk_lengths = (
            lengths[item] + concat_ranges(0, chunk_counts)
        ) // chunk_counts[item]
        self._index = (
            Bm25Index(self._terms, chunk_lengths) if len(self._terms) else None
        )

    def leaks(
        self, texts: Sequence[str], char_filter: CharacterFilter
    ) -> list[list[tuple]]:
        """Return the leaked items in each text as (item_id, score, question_overlap, answer_overlap) tuples."""
        leaks = [[] for _ in texts]
        if self._index is None:
            return leaks
        words, lengths = _tokenize_words(texts, char_filter)
        terms = pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy()
        # A passage spans two strides of one chunk length each. A stride of padding separates consecutive texts.
        stride = self._rules.chunk_words
        stride_counts = -(-lengths // stride) + 1
        text_offsets = offsets(stride_counts)
        strides = np.full((text_offsets[-1], stride), -1, np.int32)
        strides.ravel()[concat_ranges(text_offsets[:-1] * stride, lengths)] = terms
        passage_starts = concat_ranges(
            text_offsets[:-1], np.maximum(stride_counts - 2, lengths > 0)
        )
        passages = np.sort(
            np.hstack((strides[passage_starts], strides[passage_starts + 1])), axis=1
        )
        distinct_indices = np.flatnonzero(
            np.diff(passages, axis=1, prepend=np.int32(-1)) > 0
        )
        queries = passage_starts[distinct_indices // (2 * stride)]
        query_terms = passages.ravel()[distinct_indices].astype(np.int64)
        hit_passages, chunks, scores = self._index.search(
            queries, query_terms, self._rules.min_score
        )

        candidates = (
            parent_indices(stride_counts)[hit_passages] * len(self._ids)
            + self._item_of_chunk[chunks]
        )
        order = np.argsort(candidates)
        for start, count in zip(*find_runs(candidates[order])):
            hits = order[start : start + count]
            text_idx, item_idx = divmod(candidates[hits[0]], len(self._ids))
            context_indices = np.unique(
                np.clip(
                    hit_passages[hits, None] + np.arange(-1, 3),
                    0,
                    text_offsets[text_idx + 1] - 1,
                )
            )
            if overlaps := self._verify(
                item_idx, strides[context_indices].ravel().astype(np.int64)
            ):
                leaks[text_idx].append(
                    (self._ids[item_idx], min(1.0, scores[hits].max()), *overlaps)
                )
        return leaks

    def _verify(
        self, item_idx: int, passage: np.ndarray
    ) -> tuple[float | None, float | None] | None:
        """Return the question and answer overlap ratios if the item leaked, else None. An empty part's ratio is None."""
        rules = self._rules
        terms = self._terms[self._bounds[item_idx] : self._bounds[item_idx + 1]]
        if len(terms) < rules.run_words:
            return None

        def build_match_mask(part: np.ndarray) -> np.ndarray:
            ngram_size = min(rules.run_words, len(part))
            passage_ngrams = set(_ngram_hashes(passage, ngram_size).tolist())
            is_match_start = [
                ngram in passage_ngrams
                for ngram in _ngram_hashes(part, ngram_size).tolist()
            ]
            return np.convolve(is_match_start, np.ones(ngram_size)) > 0

        match_mask = build_match_mask(terms)
        if not match_mask.any():
            return None
        question_mask, answer_mask = np.split(
            match_mask, [self._question_lengths[item_idx]]
        )
        if 0 < len(answer_mask) < rules.run_words:
            answer_mask |= build_match_mask(terms[len(question_mask) :])
        overlaps = tuple(
            part.mean() if len(part) else None for part in (question_mask, answer_mask)
        )
        has_min_words = match_mask.sum() >= min(rules.min_words, len(terms))
        has_min_overlap = (
            has_min_words
            and max(overlaps[0] or 0, match_mask.mean()) >= rules.min_overlap
        )
        run_starts, run_lengths = find_runs(match_mask)
        return (
            overlaps
            if has_min_overlap
            or run_lengths[match_mask[run_starts]].max() >= rules.excerpt_words
            else None
        )


def _leak_columns(items: DataFrame, rules: LeakCriteria) -> Iterator[Column]:
    """Yield one column per index shard, containing the leaks that the shard finds in ``text``."""
    if not 0 < rules.min_score <= 1:
        raise ValueError("min_score must be above 0 and at most 1")
    use_small_batches(items.sparkSession)
    text_cols = (text_or_empty(name).alias(name) for name in ("question", "answer"))
    items = items.select(col("item_id").cast("bigint"), *text_cols)
    (total_bytes,) = items.agg(
        F.sum(octet_length("question") + octet_length("answer") + 8)
    ).first()
    num_shards = -(-(total_bytes or 1) // rules.index_bytes)
    for shard in range(num_shards):
        shard_df = items.where(
            pmod(xxhash64(*items.columns), lit(num_shards)) == shard
        ).distinct()
        yield _build_leak_column(
            shared(
                items.sparkSession,
                ItemIndex(sorted(shard_df.collect(), key=str), rules),
            )
        )


def _build_leak_column(index: Broadcast) -> Column:
    @arrow_udf(from_arrow_type(_LEAKS_TYPE))
    def search_passages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        char_filter = CharacterFilter(str.isalnum)
        for texts in batches:
            sub_batches = (
                decode_utf8(texts[row_slice])
                for row_slice in slices(
                    pc.binary_length(texts).to_numpy(), _BYTES_PER_BATCH
                )
            )
            yield pa.array(
                [
                    row
                    for sub_batch in sub_batches
                    for row in index.value.leaks(sub_batch, char_filter)
                ],
                _LEAKS_TYPE,
            )

    return search_passages(text_bytes())


def _with_leaks(
    docs: DataFrame, items: DataFrame, rules: LeakCriteria, column: str
) -> DataFrame:
    leak_cols = _leak_columns(items, rules)
    docs = docs.withColumn(column, next(leak_cols))
    for leak_col in leak_cols:
        # Materialize between shards so that a task holds only one index in memory.
        docs = materialize_to_parquet(docs, "leaks").withColumn(
            column, concat(column, leak_col)
        )
    return docs


def find_leaks(
    docs: DataFrame, items: DataFrame, rules: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return each row's doc_id and ``leaks``, an array of (item_id, score, question_overlap, answer_overlap).

    ``items`` has the columns item_id, question and answer. A null question or answer is treated as empty, and duplicate
    items count once. The array is sorted by item_id. It is empty for clean, null or empty text, or if there are no items.
    """
    leaks_df = _with_leaks(docs.select(doc_id(), "text"), items, rules, "leaks")
    return leaks_df.select("doc_id", sort_array("leaks").alias("leaks"))


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rules: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Drop the rows in which ``find_leaks`` detects a leak and return the rest unchanged."""
    column = unused_column_name(docs, "leaks")
    return _with_leaks(docs, items, rules, column).where(size(column) == 0).drop(column)
