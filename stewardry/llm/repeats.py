"""Exact substring deduplication: remove every long repeated passage using a partitioned run-length index.

An index of the whole corpus does not fit in one task, so the corpus is partitioned without losing any match:

1. Each text window is anchored at its minimizer, the substring with the smallest hash. Equal windows share an anchor.
2. Adjacent windows with the same anchor form a segment. Only its anchor, digest and position are shuffled.
3. If an anchor occurs more than once, one copy of each of its distinct segments is fetched and sent to its task.
4. The task builds a ``RunIndex`` per block of anchors, streams the matching statistics and marks the long matches.
5. The marked spans are joined back to every occurrence of the segment.

A skewed anchor, with more text than a block may hold, is deferred. Its segments go through the same steps with longer
anchors, and finally with the whole window as the anchor, which only identical segments share.
"""

from collections.abc import Callable, Iterator, Sequence
from math import inf, isqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    inline,
    least,
    length,
    lit,
    struct,
    substring,
    transform,
)

from stewardry.llm.arrays import (
    GOLDEN_RATIO_64,
    split_batches_by_bytes,
    changes,
    from_binary,
    offsets,
    parent_indices,
    concat_ranges,
    find_runs,
    slices,
)
from stewardry.llm.corpus import (
    doc_id,
    row_key,
    materialize_to_parquet,
    text_bytes,
    use_small_batches,
)
from stewardry.llm.expressions import let
from stewardry.llm.run_index import RunIndex
from stewardry.operators.joins import lookup, spread

# Approximate input bytes per index, sized so that its arrays stay in the CPU cache.
BLOCK_BYTES = 1 << 18

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def remove_repeats(
    docs: DataFrame, window: int = 400, max_bytes_per_anchor: int = 1 << 20
) -> DataFrame:
    """Return each row's doc_id, n_bytes, maximal removed ``spans`` (start, end) and remaining ``kept`` bytes.

    A byte of the UTF-8 text is removed if it lies in a ``window``-byte substring that also occurs elsewhere, in the
    same row or another, including overlapping occurrences. All occurrences are removed, so a duplicate row loses its
    whole text if that is at least one window long. Shorter and null texts are unchanged. Span boundaries may split a
    multi-byte character.

    ``max_bytes_per_anchor`` limits the text indexed for one anchor. It bounds memory and does not change the result.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    use_small_batches(docs.sparkSession)
    texts = docs.select(
        doc_id(),
        row_key().alias("key"),
        text_bytes().alias("data"),
        lit(1).alias("copies"),
    )
    n_candidates = window - window // 3
    repeat_spans = materialize_to_parquet(
        _repeated_spans(
            texts,
            window,
            sorted({n_candidates, isqrt(n_candidates), 1})[::-1],
            max_bytes_per_anchor,
        ),
        "repeats",
    )
    removal_result = _remove_spans(col("data"), coalesce("spans", array())).alias("cut")
    deduplicated = texts.join(repeat_spans, "key", "left").select(
        "doc_id", length("data").cast("bigint").alias("n_bytes"), removal_result
    )
    return deduplicated.select("doc_id", "n_bytes", "cut.spans", "cut.kept")


def _repeated_spans(
    texts: DataFrame,
    window: int,
    candidate_counts: Sequence[int],
    max_bytes_per_anchor: int,
) -> DataFrame:
    """Return (key, spans) for the texts (key, data, copies) that contain a repeated window. Spans may overlap.

    ``candidate_counts`` is the number of anchor candidates per window, for this pass and each subsequent one.
    """
    texts = texts.filter(length("data") >= window)
    segments = _filter_recurring_anchors(
        materialize_to_parquet(
            _build_segments(texts, window, candidate_counts[0]), "segments"
        )
    )
    distinct_segments = _fetch_distinct_segments(
        texts, segments, max_bytes_per_anchor if len(candidate_counts) > 1 else inf
    )
    segment_spans = _mark_long_matches(
        distinct_segments.filter(~col("crowded")), window
    )
    if not distinct_segments.filter("crowded").isEmpty():
        segment_spans = segment_spans.union(
            _repeated_spans(
                distinct_segments.filter("crowded"),
                window,
                candidate_counts[1:],
                max_bytes_per_anchor,
            )
        )

    def shift_span(span: Column) -> Column:
        return struct(
            *((span[field] + col("start")).alias(field) for field in ("start", "end"))
        )

    occurrences = lookup(
        segments.select("key", "start", "digest"),
        segment_spans,
        {"digest": "key"},
        "inner",
    )
    return occurrences.groupBy("key").agg(
        flatten(collect_set(transform("spans", shift_span))).alias("spans")
    )


def _filter_recurring_anchors(segments: DataFrame) -> DataFrame:
    """Keep only the segments that may contain a repeated window."""
    is_recurring = (F.sum("copies") > 1) | F.max("periodic")
    anchors = (
        segments.groupBy("anchor").agg(is_recurring.alias("recurs")).filter("recurs")
    )
    return materialize_to_parquet(
        lookup(segments, anchors, ["anchor"], "left_semi"), "recurring-segments"
    )


def _fetch_distinct_segments(
    texts: DataFrame, segments: DataFrame, max_bytes_per_anchor: float
) -> DataFrame:
    """Return each distinct segment as a text row (key, data, copies), with its anchor and the ``crowded`` skew flag."""
    distinct_segments = segments.groupBy("anchor", "digest", "length").agg(
        least(F.sum("copies"), lit(2)).cast("int").alias("copies"),
        F.min(struct("key", "start")).alias("first"),
    )
    anchors = distinct_segments.groupBy("anchor").agg(
        (F.sum("length") > max_bytes_per_anchor).alias("crowded")
    )
    requested_segments = collect_list(
        struct("anchor", "digest", "first.start", "length", "copies", "crowded")
    ).alias("wanted")
    requests = (
        lookup(distinct_segments, anchors, ["anchor"], "inner")
        .groupBy("first.key")
        .agg(requested_segments)
    )

    def extract_segment(text: Column, segment: Column) -> Column:
        data = substring(
            text, (segment["start"] + 1).cast("int"), segment["length"]
        ).alias("data")
        passthrough_fields = (
            segment[name].alias(name) for name in ("copies", "anchor", "crowded")
        )
        return struct(segment["digest"].alias("key"), data, *passthrough_fields)

    source_texts = (
        texts.select("key", "data").dropDuplicates(["key"]).join(requests, "key")
    )
    extracted = let(
        col("data"),
        lambda text: transform(
            "wanted", lambda segment: extract_segment(text, segment)
        ),
    )
    return materialize_to_parquet(
        source_texts.select(inline(extracted)), "distinct-segments"
    )


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining possibly overlapping ranges of doubling size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def _find_anchors(
    data: np.ndarray, window: int, n_candidates: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and hash of the leftmost minimum-hash substring in each window of ``data``."""
    position_mask = np.uint64((1 << (BLOCK_BYTES + window).bit_length()) - 1)
    hashes = (
        _sliding_reduce(
            data.astype(np.uint64),
            window - n_candidates + 1,
            lambda a, b: (a ^ (a >> 29)) * GOLDEN_RATIO_64 + b,
        )
        * GOLDEN_RATIO_64
    )
    minimizers = _sliding_reduce(
        hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64),
        n_candidates,
        np.minimum,
    )
    positions = (minimizers & position_mask).view(np.int64)
    return positions, hashes[positions].view(np.int64)


def _build_segments(texts: DataFrame, window: int, n_candidates: int) -> DataFrame:
    """Group each text's windows into segments of at most ``n_candidates`` windows that share an anchor.

    A segment is ``periodic`` if its anchor occurs at several positions within it, so it may match itself.
    """

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "data", BLOCK_BYTES // 4):
            data, bounds = from_binary(batch["data"], np.uint8)
            for block_start in range(0, len(data) - window + 1, BLOCK_BYTES):
                block = data[block_start : block_start + BLOCK_BYTES + window - 1]
                positions, anchors = _find_anchors(block, window, n_candidates)
                # Windows that cross into the next text lie between these split points and are excluded.
                is_start = changes(anchors)
                split_points = (
                    np.concatenate((bounds, bounds - window + 1)) - block_start
                )
                is_start[
                    split_points[(split_points >= 0) & (split_points < len(is_start))]
                ] = True
                starts = np.flatnonzero(is_start)
                ends = np.append(starts[1:], len(is_start))
                rows = np.searchsorted(bounds, starts + block_start, "right") - 1
                segment_counts = -((starts - ends) // n_candidates) * (
                    starts + block_start + window <= bounds[rows + 1]
                )
                run_ids = parent_indices(segment_counts)
                starts = starts[run_ids] + n_candidates * concat_ranges(
                    0, segment_counts
                )
                last_windows = np.minimum(starts + n_candidates, ends[run_ids]) - 1
                view = memoryview(block)
                digests = [
                    xxhash.xxh3_128_digest(view[a : b + window])
                    for a, b in zip(starts.tolist(), last_windows.tolist())
                ]
                yield pa.record_batch(
                    {
                        "key": batch["key"].take(rows[run_ids]),
                        "copies": batch["copies"].take(rows[run_ids]),
                        "start": starts + block_start - bounds[rows[run_ids]],
                        "length": (last_windows - starts + window).astype(np.int32),
                        "anchor": anchors[starts],
                        "digest": pa.array(digests, pa.binary()),
                        "periodic": positions[starts] != positions[last_windows],
                    }
                )

    schema = "key binary, copies int, start bigint, length int, anchor bigint, digest binary, periodic boolean"
    return texts.select("key", "copies", "data").mapInArrow(segment_batches, schema)


def _mark_long_matches(segments: DataFrame, window: int) -> DataFrame:
    """Index blocks of whole anchor groups; return (key, spans) for segments with a match of at least one window."""

    def mark_block(block: pa.RecordBatch) -> pa.RecordBatch:
        data, bounds = from_binary(block["data"], np.uint8)
        is_long = (
            RunIndex(
                data, np.diff(bounds), block["copies"].to_numpy()
            ).matching_statistics()
            >= window
        )
        starts, lengths = find_runs(is_long, parent_indices(np.diff(bounds)))
        starts, lengths = starts[is_long[starts]], lengths[is_long[starts]]
        rows = np.searchsorted(bounds, starts, "right") - 1
        starts -= bounds[rows]
        first_indices, counts = find_runs(rows)
        spans = _to_span_lists(starts, starts + lengths + window - 1, counts)
        return pa.record_batch(
            {"key": block["key"].take(rows[first_indices]), "spans": spans}
        )

    def mark_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in batches:
            batch = pa.concat_batches([*carryover, batch])
            bounds = offsets(find_runs(batch["anchor"].to_numpy())[1])
            sizes = np.diff(from_binary(batch["data"], np.uint8)[1][bounds])
            blocks = [
                batch[bounds[part.start] : bounds[part.stop]]
                for part in slices(sizes, BLOCK_BYTES)
            ]
            carryover = blocks[-1:]
            yield from map(mark_block, blocks[:-1])
        yield from map(mark_block, carryover)

    sorted_segments = spread(
        segments.select("anchor", "key", "copies", "data"), ["anchor"]
    ).sortWithinPartitions("anchor")
    return sorted_segments.mapInArrow(mark_batches, f"key binary, spans {_SPANS_TYPE}")


def _to_span_lists(
    starts: np.ndarray, ends: np.ndarray, counts: np.ndarray
) -> pa.Array:
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.ListArray.from_arrays(offsets(counts).astype(np.int32), spans)


def _remove_spans(data: Column, spans: Column) -> Column:
    """Merge overlapping or adjacent spans, and return a struct of the merged spans and the bytes outside them."""

    @arrow_udf(f"spans {_SPANS_TYPE}, kept binary")
    def merge_and_remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        flat_spans = span_lists.flatten()
        bounds = offsets(span_lists.value_lengths().to_numpy()).tolist()
        intervals = list(
            zip(
                flat_spans.field("start").to_numpy().tolist(),
                flat_spans.field("end").to_numpy().tolist(),
            )
        )
        merged, counts, cleaned_texts = [], [], []
        for text, lo, hi in zip(texts.to_pylist(), bounds, bounds[1:]):
            endpoints = []
            for start, end in sorted(intervals[lo:hi]):
                if endpoints and start <= endpoints[-1]:
                    endpoints[-1] = max(endpoints[-1], end)
                else:
                    endpoints += (start, end)
            merged += endpoints
            counts.append(len(endpoints) // 2)
            cleaned_texts.append(
                b"".join(
                    text[a:b]
                    for a, b in zip([0, *endpoints[1::2]], [*endpoints[::2], len(text)])
                )
            )
        starts, ends = np.array(merged, np.int64).reshape(-1, 2).T
        columns = [
            _to_span_lists(starts, ends, np.array(counts, np.int64)),
            pa.array(cleaned_texts, pa.binary()),
        ]
        return pa.StructArray.from_arrays(columns, ["spans", "kept"])

    return merge_and_remove_spans(data, spans)
