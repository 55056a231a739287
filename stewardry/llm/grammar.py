"""Re-Pair compression of one shard's token ids (Larsson and Moffat, "Off-line Dictionary-Based Compression", 2000).

Frequent pairs of adjacent symbols are iteratively replaced with new symbols. Each iteration replaces many pairs at
once: every pair that is more frequent than both of the pairs it overlaps.
"""

from dataclasses import dataclass

import numpy as np

from stewardry.llm.arrays import GOLDEN_RATIO_64, offsets, find_runs, sort_with_indices


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar. Symbols below ``terminals`` are token ids; ``terminals + i`` expands to ``rules[i]``."""

    terminals: int
    rules: np.ndarray
    expansion_lengths: np.ndarray
    symbols: np.ndarray

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, expanding only the symbols that overlap that range."""
        lengths = np.concatenate(
            (np.ones(self.terminals, np.int64), self.expansion_lengths)
        )
        bounds = offsets(lengths[self.symbols])
        stop = bounds[-1] if stop is None else min(stop, bounds[-1])
        is_full_range = start == 0 and stop == bounds[-1]
        ids = np.empty(max(0, stop - start), "<u4")
        left_children, right_children = self.rules.T.copy()
        symbols = self.symbols
        positions = bounds[:-1] - start
        while symbols.size and ids.size:
            if not is_full_range:
                in_range = np.flatnonzero(
                    (positions < len(ids)) & (positions + lengths[symbols] > 0)
                )
                symbols = symbols[in_range]
                positions = positions[in_range]
            # A later iteration overwrites each nonterminal with the first token of its expansion.
            ids[np.maximum(positions, 0)] = symbols
            nonterminal_idx = np.flatnonzero(symbols >= self.terminals)
            rule_ids = symbols[nonterminal_idx] - self.terminals
            positions = positions[nonterminal_idx]
            left = left_children[rule_ids]
            symbols = np.concatenate((left, right_children[rule_ids]))
            positions = np.concatenate((positions, positions + lengths[left]))
        return ids


def re_pair(ids: np.ndarray, min_count: int = 4) -> Grammar:
    """Compress a sequence into a grammar in which each rule replaces at least ``min_count`` occurrences of a pair."""
    symbols = ids.astype(np.int64)
    keep_mask = np.ones(len(ids), bool)
    num_terminals = int(symbols.max(initial=0)) + 1
    rules = [np.empty((0, 2), np.int64)]
    lengths = np.ones(num_terminals, np.int64)
    # Track the symbol positions of candidate pairs only, since no replacement can make a rare pair frequent.
    left_pos = np.arange(len(ids) - 1)
    right_pos = left_pos + 1
    while left_pos.size:
        symbol_bits = len(lengths).bit_length()
        pairs, sort_idx = sort_with_indices(
            symbols[left_pos] << symbol_bits | symbols[right_pos]
        )
        starts, counts = find_runs(pairs)
        pairs = pairs[starts]
        tie_break = (pairs.view(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(48)).view(
            np.int64
        )
        pair_ids = np.empty(len(sort_idx), np.int64)
        pair_ids[sort_idx] = np.repeat(np.arange(len(pairs)), counts)
        priority = ((counts << 16 | tie_break) * (counts >= min_count))[pair_ids]
        overlaps_next = np.append(right_pos[:-1] == left_pos[1:], False)
        selected = _local_maxima(priority, overlaps_next)

        is_rule = np.bincount(pair_ids[selected], minlength=len(pairs)) >= min_count
        replaced = selected[is_rule[pair_ids[selected]]]
        symbols[left_pos[replaced]] = (len(lengths) - 1 + np.cumsum(is_rule))[
            pair_ids[replaced]
        ]
        keep_mask[right_pos[replaced]] = False
        overlapping = replaced[overlaps_next[replaced]]
        left_pos[overlapping + 1] = left_pos[overlapping]
        rules.append(np.column_stack(np.divmod(pairs[is_rule], 1 << symbol_bits)))
        lengths = np.append(lengths, lengths[rules[-1]].sum(axis=1))

        priority[selected] = 0
        candidates = np.flatnonzero(priority > 0)
        left_pos = left_pos[candidates]
        right_pos = right_pos[candidates]
    return Grammar(
        num_terminals,
        np.concatenate(rules),
        lengths[num_terminals:],
        symbols[np.flatnonzero(keep_mask)],
    )


def _local_maxima(priority: np.ndarray, overlaps_next: np.ndarray) -> np.ndarray:
    """Return indices of pairs with no higher-priority overlap. In a run of ties, e.g. 'aaaa', take every other pair."""
    overlaps = overlaps_next[:-1]
    is_maximum = priority > 0
    is_maximum[:-1] &= ~(overlaps & (priority[:-1] < priority[1:]))
    is_maximum[1:] &= ~(overlaps & (priority[1:] < priority[:-1]))
    ties = (
        np.flatnonzero(overlaps & (priority[1:] == priority[:-1]) & (priority[1:] > 0))
        + 1
    )
    starts, lengths = find_runs(ties - np.arange(len(ties)))
    is_maximum[ties[(ties - np.repeat(ties[starts], lengths)) % 2 == 0]] = False
    return np.flatnonzero(is_maximum)
