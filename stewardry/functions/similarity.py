"""String similarity functions. Lengths and positions are measured in code points."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    expr,
    greatest,
    length,
    levenshtein,
    pandas_udf,
    try_divide,
)


def edit_similarity(a: Column, b: Column) -> Column:
    """Return 1 - (Levenshtein distance / length of the longer string), or null if both strings are empty."""
    return 1 - try_divide(levenshtein(a, b), greatest(length(a), length(b)))


def matched_characters(a: Column, b: Column) -> Column:
    """Count Ratcliff/Obershelp matching characters: match the longest common substring, then recurse on both sides.

    Ties are broken by the earliest position in ``a``, then in ``b``, so the count depends on argument order.
    Spark has no built-in equivalent, so this runs as a Python UDF and should only be applied to pairs that have
    passed cheaper filters. Neither string may be null.
    """

    def count_pair_matches(first: str, second: str) -> int:
        total, stack = 0, [(first, second)]
        while stack:
            x, y = stack.pop()
            start = size = 0
            for i in range(len(x)):
                while i + size < len(x) and x[i : i + size + 1] in y:
                    start, size = i, size + 1
            if size:
                prefix, _, suffix = y.partition(x[start : start + size])
                stack += [(x[:start], prefix), (x[start + size :], suffix)]
                total += size
        return total

    @arrow_udf("int")
    def count_matched(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(count_pair_matches, left.to_pylist(), right.to_pylist()), pa.int32()
        )

    # Mark the UDF nondeterministic so the optimiser does not inline it into a later filter and evaluate it twice.
    return count_matched.asNondeterministic()(a, b)


def character_bitmask(column: str) -> Column:
    """Build a 64-bit mask of a string column, setting one bit per (character, occurrence number) pair.

    Inserting or deleting a character flips at most one bit, so the Hamming distance between two masks
    is a lower bound on the insertion/deletion distance between the strings.
    """
    prior_occurrences = f"i - length(replace(left({column}, i), c))"
    bits = f"transform(split({column}, ''), (c, i) -> shiftleft(1L, ascii(c) + 26 * ({prior_occurrences})))"
    return expr(f"aggregate({bits}, 0L, (summary, bit) -> summary | bit)")


def wide_character_bitmask(column: str, num_words: int) -> Column:
    """Like ``character_bitmask``, but as an array of ``num_words`` 64-bit words, for strings that would saturate one."""
    prior_occurrences = f"i - length(replace(left({column}, i), c))"
    occurrences = f"transform(split({column}, ''), (c, i) -> named_struct('code', ascii(c), 'before', {prior_occurrences}))"
    bit = f"IF(use.before % {num_words} = k, shiftleft(1L, use.code + 26 * int(use.before DIV {num_words})), 0L)"
    merge_lambda = f"(summary, use) -> transform(summary, (word, k) -> word | {bit})"
    return expr(
        f"aggregate({occurrences}, array_repeat(0L, {num_words}), {merge_lambda})"
    )


def order_min_hashes(text: Column, num_sketches: int, sketch_size: int) -> Column:
    """Return an array of ``num_sketches`` Order MinHash sketches (Marçais et al., 2019) for fairly short strings.

    Each sketch hashes the ``sketch_size`` characters with the lowest seeded hash values, in their original
    order. Similar strings share at least one sketch with high probability, while dissimilar ones rarely do.
    """

    @pandas_udf("array<bigint>")
    def sketch(texts: pd.Series) -> pd.Series:
        # Build one zero-padded row of code points per string. Padding ranks last.
        width = max(sketch_size, int(texts.str.len().max()))
        code_points = (
            texts.to_numpy(dtype=f"U{width}").view(np.uint32).reshape(len(texts), width)
        )
        prior_occurrences = np.tril(
            code_points[:, :, None] == code_points[:, None, :], -1
        ).sum(axis=2)
        tokens, token_indices = np.unique(
            code_points.astype(np.int64) << 16 | prior_occurrences, return_inverse=True
        )
        position_weights = pd.util.hash_array(np.arange(1, sketch_size + 1))
        sketches = np.empty((len(texts), num_sketches), dtype=np.uint64)
        for seed in range(num_sketches):
            ranks = pd.util.hash_array(tokens + (seed << 40))
            ranks[tokens < 1 << 16] = np.iinfo(np.uint64).max
            hashes = ranks[token_indices.reshape(code_points.shape)]
            positions = np.sort(
                np.argpartition(hashes, sketch_size - 1, axis=1)[:, :sketch_size],
                axis=1,
            )
            sketches[:, seed] = (
                np.take_along_axis(hashes, positions, axis=1) @ position_weights
            )
        return pd.Series(list(sketches.view(np.int64)))

    return sketch.asNondeterministic()(text)
