"""NumPy and Arrow helpers for code that runs on the executors."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from stewardry.llm.corpus import BATCH_BYTES

# 2^64 divided by the golden ratio: an odd hash multiplier that mixes every input bit into the high bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
SPACE = ord(" ")


def slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices of items totalling at most ``max_size``. An oversized item gets its own slice."""
    bounds, start = offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``max_bytes`` in a binary column. An oversized row gets its own batch."""
    for batch in batches:
        for row_slice in slices(pc.binary_length(batch[column]).to_numpy(), max_bytes):
            yield batch[row_slice]


def decode_utf8(texts: pa.Array) -> list[str]:
    """Decode UTF-8 values to strings, replacing invalid bytes with U+FFFD."""
    return [
        text.decode(errors="replace") for text in texts.to_numpy(zero_copy_only=False)
    ]


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of concatenated items with the given lengths, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Given list lengths, return the parent list index of each element in the flattened array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row and every row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs of consecutive equal rows."""
    starts = np.flatnonzero(changes(*columns))
    return starts, np.append(starts[1:], len(columns[0]))[: len(starts)] - starts


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort non-negative int64 keys and return them with their original indices.

    Sorting values is several times faster than ``argsort``, so the index is packed into the key's low bits if it fits.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        indices = np.argsort(keys, kind="stable")
        return keys[indices], indices
    packed = keys << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def as_binary(values: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    """Build a binary column whose row i contains the bytes of ``values[row_offsets[i]:row_offsets[i + 1]]``."""
    byte_offsets = (row_offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(row_offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row offsets of a binary column. Inverse of ``as_binary``."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    _, byte_offsets, data = column.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int32, len(column) + 1, 4 * column.offset
    ).astype(np.int64)
    values = np.frombuffer(data, np.uint8)[byte_offsets[0] : byte_offsets[-1]].view(
        dtype
    )
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def compress_uint32(values: np.ndarray) -> bytes:
    """Split uint32 values into four byte planes, least significant first, and compress them as one zstd frame."""
    return zstandard.compress(
        values.astype("<u4").reshape(-1).view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def decompress_uint32(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.stack(planes, axis=1).ravel().view("<u4").astype(np.int64)


class CharacterFilter:
    """Converts text to code points, replacing each character that fails a predicate with a space."""

    def __init__(self, predicate: Callable[[str], bool]):
        self._keep = predicate
        self._table = np.zeros(0x110000, np.uint32)

    def __call__(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        mapped = self._table.take(code_points)
        if mapped.all():
            return mapped
        for code_point in np.unique(code_points[mapped == 0]).tolist():
            self._table[code_point] = (
                code_point if self._keep(chr(code_point)) else SPACE
            )
        return self._table.take(code_points)
