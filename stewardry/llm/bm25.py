"""A BM25 inverted index that evaluates batches of threshold queries with block-max WAND.

Posting lists are split into blocks by entry id, with the same boundaries for all terms, and each block stores its
maximum score (Ding and Suel, 2011; Dimopoulos, Nepomnyachiy and Suel, "Optimizing Top-k Document Retrieval Strategies
for Block-Max Indexes", 2013). Blocks whose maxima sum to less than the threshold are skipped. In the rest, cursors
advance to the next pivot: the first entry where the maxima of the cursors at or before it could reach the threshold.
"""

from collections.abc import Iterator

import numpy as np

from stewardry.llm.arrays import (
    offsets,
    parent_indices,
    concat_ranges,
    find_runs,
    slices,
)

K1, B = 1.2, 0.75

# Maximum number of block maxima summed per batch.
_MAXIMA_PER_BATCH = 1 << 17

# Tolerance for threshold comparisons, so that floating-point summation order cannot drop a hit.
_ROUNDING_TOLERANCE = 1e-9

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


class Bm25Index:
    """An inverted index built from the concatenated term ids and the lengths of its entries.

    Each entry's BM25 score is normalised by its score against its own terms, so a single threshold between
    0 and 1 works for entries of any length.
    """

    def __init__(self, terms: np.ndarray, lengths: np.ndarray, block_entries: int = 4):
        self._block_entries = block_entries
        self._blocks = -(-len(lengths) // block_entries)
        postings, term_freq = np.unique(
            terms * len(lengths) + parent_indices(lengths), return_counts=True
        )
        term_ids, self._entry = np.divmod(postings, len(lengths))
        doc_freq = np.bincount(term_ids)
        idf = np.log1p((len(lengths) - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = K1 * (1 - B + B * lengths / lengths.mean())
        scores = (
            idf[term_ids]
            * term_freq
            * (K1 + 1)
            / (term_freq + length_norm[self._entry])
        )
        self._score = scores / np.bincount(self._entry, scores)[self._entry]

        self._first, block_sizes = find_runs(term_ids, self._entry // block_entries)
        self._end = self._first + block_sizes
        self._block = self._entry[self._first] // block_entries
        self._block_max = np.maximum.reduceat(self._score, self._first)
        self._place = self._entry % block_entries
        self._list_sizes = np.bincount(term_ids[self._first])
        self._list_starts = offsets(self._list_sizes)[:-1]

    def search(self, queries: np.ndarray, terms: np.ndarray, threshold: float) -> Hits:
        """Return each (query, entry, score) reaching the threshold. Expects distinct (query, term) pairs in query order."""
        query_offsets = offsets(find_runs(queries)[1])
        query_costs = (
            np.diff(offsets(self._list_sizes[terms])[query_offsets]) + self._blocks
        )
        hits = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for batch in slices(query_costs, _MAXIMA_PER_BATCH):
            start = query_offsets[batch.start]
            stop = query_offsets[batch.stop]
            query_indices = parent_indices(
                np.diff(query_offsets[batch.start : batch.stop + 1])
            )
            for lanes, entries, scores in self._search_blocks(
                query_indices, terms[start:stop], threshold - _ROUNDING_TOLERANCE
            ):
                hits.append(
                    (
                        queries[query_offsets[batch.start + lanes // self._blocks]],
                        entries,
                        scores,
                    )
                )
        return tuple(map(np.concatenate, zip(*hits)))

    def _search_blocks(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[Hits]:
        """Yield hits as (lane, entry, score). A lane is a (query, block) pair, and all lanes advance in lockstep."""
        list_sizes = self._list_sizes[terms]
        block_size = self._block_entries
        blocks = concat_ranges(self._list_starts[terms], list_sizes)
        cursor_lane = (
            np.repeat(queries * self._blocks, list_sizes) + self._block[blocks]
        )
        is_candidate = np.bincount(cursor_lane, self._block_max[blocks]) >= threshold
        lanes = np.flatnonzero(is_candidate)
        cursors = np.flatnonzero(is_candidate[cursor_lane])
        cursor_lane = (np.cumsum(is_candidate) - 1)[cursor_lane[cursors]]
        blocks = blocks[cursors]
        position = self._first[blocks]
        end = self._end[blocks]
        block_max = self._block_max[blocks]

        while cursor_lane.size:
            entry_offset = self._place[position]
            upper_bounds = np.bincount(
                entry_offset * len(lanes) + cursor_lane,
                block_max,
                block_size * len(lanes),
            ).reshape(block_size, -1)
            pivots = (upper_bounds.cumsum(axis=0) < threshold).sum(axis=0)
            cursor_pivot = pivots[cursor_lane]
            # Score a pivot only when no cursor is behind it. Until then, advance the lagging cursors.
            is_behind = entry_offset < cursor_pivot
            is_ready = np.bincount(cursor_lane, is_behind, len(lanes)) == 0
            is_scored = (entry_offset == cursor_pivot) & is_ready[cursor_lane]
            scores = np.bincount(
                cursor_lane, self._score[position] * is_scored, len(lanes)
            )
            hit_indices = np.flatnonzero(scores >= threshold)
            yield lanes[hit_indices], lanes[
                hit_indices
            ] % self._blocks * block_size + pivots[hit_indices], scores[hit_indices]
            position = position + (is_behind | is_scored)
            active = np.flatnonzero((cursor_pivot < block_size) & (position < end))
            cursor_lane = cursor_lane[active]
            position = position[active]
            end = end[active]
            block_max = block_max[active]
