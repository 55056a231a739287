from collections import Counter
from hashlib import sha256
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stewardry.llm.queries import repeated_passages
from stewardry.llm.repeats import remove_repeats
from stewardry.llm.run_index import RunIndex
from tests.comparing import assert_same_rows
from tests.llm.documents import make_documents, generate_text, read_corpus


def reference_remove_repeats(
    texts: list[bytes], window: int
) -> list[tuple[list[int], bytes]]:
    """Return each text's removed span boundaries and remaining bytes, using brute-force window counting."""
    window_counts = Counter(
        hash(text[i : i + window])
        for text in texts
        for i in range(len(text) - window + 1)
    )
    results = []
    for text in texts:
        is_removed = np.zeros(len(text), bool)
        for i in range(len(text) - window + 1):
            if window_counts[hash(text[i : i + window])] > 1:
                is_removed[i : i + window] = True
        boundaries = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).tolist()
        results.append(
            (boundaries, np.frombuffer(text, np.uint8)[~is_removed].tobytes())
        )
    return results


def build_run_index(strings: list[bytes], counts: list[int]) -> RunIndex:
    return RunIndex(
        np.frombuffer(b"".join(strings), np.uint8),
        np.array(list(map(len, strings))),
        np.array(counts),
    )


def assert_removal_matches_reference(
    corpus, texts: list[str], window: int, anchor_bytes: int
):
    deduped_df = remove_repeats(corpus(make_documents(texts)), window, anchor_bytes)
    actual = deduped_df.selectExpr(
        "doc_id", "flatten(transform(spans, s -> array(s.start, s.end)))", "kept"
    )
    expected = reference_remove_repeats([text.encode() for text in texts], window)
    assert_same_rows(actual, [(i, *result) for i, result in enumerate(expected)])


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.text("ab\0", min_size=1, max_size=25), st.integers(1, 3)),
        min_size=1,
        max_size=5,
    )
)
def test_matching_statistics_equal_longest_common_prefix_with_other_suffixes(entries):
    strings = [text.encode() for text, _ in entries]
    counts = [count for _, count in entries]
    suffixes = [
        (text[i:], count)
        for text, count in zip(strings, counts)
        for i in range(len(text))
    ]
    expected = [
        max(
            len(commonprefix([suffix, other])) * (j != i or count > 1)
            for j, (other, _) in enumerate(suffixes)
        )
        for i, (suffix, count) in enumerate(suffixes)
    ]
    assert build_run_index(strings, counts).matching_statistics().tolist() == expected


def test_duplicates_do_not_increase_index_run_count():
    text = generate_text(1, 100).encode()
    assert (
        build_run_index([text] * 50, [1] * 50).run_count
        == build_run_index([text], [50]).run_count
        <= len(text)
    )


def test_removed_bytes_match_brute_force_reference(spark, any_corpus_dir):
    docs = read_corpus(any_corpus_dir)
    texts = [doc.text.encode() for doc in docs]
    expected = [
        (
            doc.doc_id,
            len(text),
            len(text) - len(remaining),
            len(boundaries) // 2,
            sha256(remaining).hexdigest(),
        )
        for doc, text, (boundaries, remaining) in zip(
            docs, texts, reference_remove_repeats(texts, 400)
        )
    ]
    assert_same_rows(repeated_passages(spark, any_corpus_dir), expected)


@pytest.mark.parametrize(
    ("window", "anchor_bytes"), [(1, 100), (14, 1 << 20), (14, 40)]
)
def test_short_windows_on_binary_alphabet_with_and_without_anchor_skew(
    corpus, window, anchor_bytes
):
    rng = Random(window)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 120))) for _ in range(60)]
    assert_removal_matches_reference(
        corpus, [*texts, "xyzxyzxyzxyzxyzxy", "q" * 14, "r" * 15], window, anchor_bytes
    )


def test_removes_frequent_passages_and_repeats_at_window_and_block_boundaries(corpus):
    frequent = generate_text("hot", 130)
    full_window = generate_text(1, 200)[:400]
    too_short = generate_text(2, 200)[:399]
    long_text = generate_text("long", 54_000)
    texts = [
        f"{generate_text(i, 60)} {frequent} {generate_text(-i, 60)}"
        for i in range(3, 43)
    ]
    texts += [
        f"<{full_window}>",
        f"[{full_window}]",
        f"<{too_short}>",
        f"[{too_short}]",
        full_window[:200],
        full_window[200:],
    ]
    assert_removal_matches_reference(
        corpus,
        [*texts, long_text, long_text[2**18 - 300 : 2**18 + 500]],
        400,
        anchor_bytes=2000,
    )
