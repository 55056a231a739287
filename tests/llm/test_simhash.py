import re
from itertools import combinations
from random import Random

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from stewardry.llm.queries import simhash_groups
from stewardry.llm.simhash import covering_masks, drop_near_duplicates, spanning_edges
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.documents import Document, generate_text, read_corpus


def reference_simhash(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = (
        [words[i : i + 4] for i in range(max(1, len(words) - 3))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def reference_close_pairs(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def test_groups_match_all_pairs_reference(spark, any_corpus_dir):
    docs = [
        (doc.doc_id, reference_simhash(doc.text)) for doc in read_corpus(any_corpus_dir)
    ]
    fingerprints = {fp for _, fp in docs}
    components = find_connected_components(
        fingerprints, reference_close_pairs(fingerprints, 4)
    )
    min_doc_ids = {
        fp: min(
            (i for i, other in docs if other in components[fp] and i is not None),
            default=None,
        )
        for fp in fingerprints
    }
    assert_same_rows(
        simhash_groups(spark, any_corpus_dir),
        [(i, f"{fp:016x}", min_doc_ids[fp]) for i, fp in docs],
    )


@given(st.integers(0, 5), st.data())
def test_masks_cover_any_difference_within_hamming_radius_at_both_levels(radius, data):
    diff_bits = sum(
        1 << bit for bit in data.draw(st.sets(st.integers(0, 63), max_size=radius))
    )
    matching_masks = [mask for mask in covering_masks(radius) if not mask & diff_bits]
    assert matching_masks and any(
        not refined & diff_bits for refined in covering_masks(radius, matching_masks[0])
    )


def test_refined_masks_limit_free_bits_in_oversized_buckets():
    assert (
        max(
            (~refined % 2**64).bit_count()
            for mask in covering_masks(4)
            for refined in covering_masks(4, mask)
        )
        <= 16
    )


@pytest.mark.parametrize(("radius", "bucket_size"), [(4, 1000), (4, 5), (2, 5), (0, 5)])
def test_spanning_edges_preserve_connected_components_for_any_bucket_size(
    frame, radius, bucket_size
):
    rng = Random(1)
    centres = [rng.getrandbits(64) for _ in range(3)] + [0, 2**64 - 1]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        for _ in range(500)
    )
    fingerprints = {(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks}
    edges = collect_rows(
        spanning_edges(
            frame("fingerprint bigint", [(fp,) for fp in fingerprints]),
            radius,
            bucket_size,
        )
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, reference_close_pairs(fingerprints, radius)
    )


def test_deduplication_keeps_one_complete_row_per_group(corpus):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 50)
    near_duplicates = [
        Document(None, text),
        Document(7, text.upper()),
        Document(5, f"{text} more"),
        Document(6, text),
    ]
    same_id_duplicates = [
        Document(8, other_text, source="b"),
        Document(8, other_text, source="a"),
        Document(8, other_text, source="a"),
    ]
    distinct_docs = [Document(8, "another"), Document(None, "alone"), Document(9, None)]
    docs = corpus(
        [*near_duplicates, *same_id_duplicates, *distinct_docs, Document(10, "")]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected = [near_duplicates[2], same_id_duplicates[1], *distinct_docs]
    assert_same_rows(deduped_df.select(*Document._fields), expected)
