"""A run-length compressed Burrows-Wheeler transform (BWT) index over the strings in one task.

Only the BWT runs are stored, with the text position sampled at both ends of each run (Gagie, Navarro and Prezza,
"Fully Functional Suffix Trees and Optimal Text Searching in BWT-Runs Bounded Space", 2020). Matching statistics are
streamed from right to left as in Boucher et al., "PHONI: Streamed Matching Statistics with Multi-Genome
References" (2021). Duplicate strings add no runs; they only lengthen existing ones.
"""

import numpy as np

from stewardry.llm.arrays import (
    changes,
    offsets,
    concat_ranges,
    find_runs,
    sort_with_indices,
)

# End-of-string symbol in the BWT. It sorts before every byte.
_END_SENTINEL = -1


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of an int64 text by prefix doubling. The last symbol must be unique."""
    size = len(symbols)
    symbol_bits = max(1, int(symbols.max()).bit_length())
    prefix_length = max(1, (63 - size.bit_length()) // symbol_bits)
    keys = symbols.copy()
    for shift in range(1, prefix_length):
        keys <<= symbol_bits
        keys[:-shift] |= symbols[shift:]

    suffix_order = np.empty(size, np.int64)
    rank = np.empty(size, np.int32)
    rows = suffixes = np.arange(size)
    while rows.size:
        keys, sort_indices = sort_with_indices(keys)
        suffix_order[rows] = suffixes = suffixes[sort_indices]
        is_new_key = changes(keys)
        rank[suffixes] = np.maximum.accumulate(rows * is_new_key)
        tied = np.flatnonzero(~(is_new_key & np.append(is_new_key[1:], True)))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = rank[suffixes].astype(np.int64) * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_order


def common_prefix_lengths(
    text: np.ndarray, a: np.ndarray, b: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length for each pair of byte positions, capped at the pair's limit."""
    padded = np.append(text, np.zeros(8, np.uint8))
    words = np.ndarray(len(text), "<u8", padded, strides=(1,)).copy()
    lengths = np.zeros(len(a), np.int64)
    active_pairs = np.arange(len(a))
    offset = 0
    while active_pairs.size:
        diff_bits = words[a[active_pairs] + offset] ^ words[b[active_pairs] + offset]
        lengths[active_pairs] += (
            np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        )
        offset += 8
        active_pairs = active_pairs[
            np.flatnonzero((diff_bits == 0) & (limits[active_pairs] > offset))
        ]
    return np.minimum(lengths, limits)


class RunIndex:
    """Run-length BWT index built from the strings' concatenated bytes, lengths and occurrence counts."""

    def __init__(self, data: np.ndarray, lengths: np.ndarray, copies: np.ndarray):
        self._lengths = lengths
        self._end_rows = offsets(copies)[:-1]
        ends = np.cumsum(lengths + 1) - 1
        text = np.insert(data, np.cumsum(lengths), 0)
        symbols = text.astype(np.int64) + len(lengths)
        symbols[ends] = np.arange(len(lengths))
        suffix_order = suffix_array(symbols)

        chars = text.astype(np.int16)
        chars[ends] = _END_SENTINEL
        bwt = chars[suffix_order - 1]
        run_starts, run_lengths = find_runs(bwt)
        bounds = offsets(np.repeat(copies, lengths + 1)[suffix_order])[
            np.append(run_starts, len(suffix_order))
        ]
        self._first_row = bounds[:-1]
        self._last_row = bounds[1:] - 1
        is_run_start = np.zeros(-(-bounds[-1] // 64) * 64, bool)
        is_run_start[self._first_row] = True
        self._start_bits = np.packbits(is_run_start, bitorder="little").view("<u8")
        self._runs_before = offsets(np.bitwise_count(self._start_bits)) - 1

        # LF mapping (prepending each suffix's BWT character) shifts a run as a unit and orders the runs by character.
        lf_order = np.argsort(bwt[run_starts], kind="stable")
        self._shift = np.empty(len(run_starts), np.int64)
        self._shift[lf_order] = (
            offsets(np.diff(bounds)[lf_order])[:-1] - self._first_row[lf_order]
        )

        # Use the sampled run ends to compute the LCP between runs that become adjacent after LF mapping.
        upper = suffix_order[(run_starts + run_lengths - 1)[lf_order[:-1]]] - 1
        lower = suffix_order[run_starts[lf_order[1:]]] - 1
        suffix_lengths = -concat_ranges(-lengths, lengths + 1)
        boundary_lcps = common_prefix_lengths(
            text, upper, lower, np.minimum(suffix_lengths[upper], suffix_lengths[lower])
        )
        self._seam_above, self._seam_below = np.zeros((2, len(run_starts)), np.int32)
        self._seam_above[lf_order[1:]] = self._seam_below[lf_order[:-1]] = boundary_lcps

    @property
    def run_count(self) -> int:
        return len(self._shift)

    def _run_of(self, rows: np.ndarray) -> np.ndarray:
        word_indices = rows >> 6
        return self._runs_before[word_indices] + np.bitwise_count(
            self._start_bits[word_indices] << (~rows & 63).view(np.uint64)
        )

    def matching_statistics(self) -> np.ndarray:
        """Return, for each byte, the length of the longest substring that starts there and also occurs elsewhere.

        All strings are traversed backwards in lockstep. A suffix's longest match is in the row above or below it.
        Within a run, that neighbour has the same preceding character, so the match length grows by one; at a run
        boundary it is reset to the precomputed LCP.
        """
        longest_first = np.argsort(-self._lengths)
        rows = self._end_rows[longest_first]
        positions = np.cumsum(self._lengths)[longest_first]
        lcp_above = lcp_below = np.zeros(len(rows), np.int32)
        match_lengths = np.empty(self._lengths.sum(), np.int32)
        for n_active in np.searchsorted(
            -self._lengths[longest_first], -np.arange(self._lengths.max())
        ).tolist():
            rows = rows[:n_active]
            positions = positions[:n_active] - 1
            run = self._run_of(rows)
            lcp_above = np.where(
                rows == self._first_row[run],
                self._seam_above[run],
                lcp_above[:n_active] + 1,
            )
            lcp_below = np.where(
                rows == self._last_row[run],
                self._seam_below[run],
                lcp_below[:n_active] + 1,
            )
            rows = rows + self._shift[run]
            match_lengths[positions] = np.maximum(lcp_above, lcp_below)
        return match_lengths
