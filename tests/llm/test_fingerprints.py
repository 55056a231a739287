from collections import Counter
from statistics import mean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sort_array

from stewardry.llm import fingerprints as sampling
from stewardry.llm.fingerprints import (
    compute_fingerprints,
    fingerprint_similarity,
    term_frequencies,
)
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.documents import EDGE_CASE_DOCUMENTS, make_documents, generate_text


def test_term_frequencies_count_lowercased_words(corpus):
    docs = corpus(make_documents(["b a B  c\nb a", "", " x "]))
    weights = docs.select(
        sort_array(term_frequencies(col("text"))["weight"]).cast("array<int>")
    )
    assert_same_rows(weights, [([1, 2, 3],), ([],), ([1],)])


def test_collision_rate_approximates_weighted_jaccard_similarity(frame):
    cases = [([1, 1, 1], [1, 1, 0]), ([1], [4]), ([0.2, 3.5, 7], [0.9, 3.5, 1.25])]
    cases += [([100, 1], [1, 100]), ([1, 0], [0, 1])]
    rows = [
        (
            case,
            trial,
            side,
            [
                (f"{trial} {term}", float(weight))
                for term, weight in enumerate(weights)
                if weight
            ],
        )
        for case, pair in enumerate(cases)
        for trial in range(200)
        for side, weights in enumerate(pair)
    ]
    bags_df = frame(
        "kind int, trial int, side int, bag array<struct<term: string, weight: double>>",
        rows,
    )
    fingerprints_df = compute_fingerprints(
        bags_df, ["kind", "trial", "side"], col("bag")
    )
    rates = collect_rows(
        fingerprints_df.groupBy("kind", "trial").agg(
            fingerprint_similarity(F.min("fingerprint"), F.max("fingerprint"))
        )
    )
    for case, (a, b) in enumerate(cases):
        jaccard = sum(map(min, a, b)) / sum(map(max, a, b))
        assert mean(rate for kind, _, rate in rates if kind == case) == pytest.approx(
            jaccard, abs=0.015
        )


def test_term_pruning_does_not_change_fingerprints(corpus, monkeypatch):
    docs = corpus(make_documents(generate_text(i, 3**i) for i in range(9)))
    with_pruning = collect_rows(compute_fingerprints(docs))
    monkeypatch.setattr(sampling, "_HOPELESS", 1e30)
    assert_same_rows(compute_fingerprints(docs), with_pruning)


def test_fingerprints_handle_edge_cases_without_python_udfs(corpus):
    fingerprints_df = compute_fingerprints(
        corpus(EDGE_CASE_DOCUMENTS).repartition(3), ["doc_id", "text"]
    )
    rows = collect_rows(fingerprints_df)
    assert Counter(row[:2] for row in rows) == Counter(
        doc[:2] for doc in EDGE_CASE_DOCUMENTS
    )
    distinct_pairs = {
        (" ".join((row.text or "").split()), row.fingerprint) for row in rows
    }
    assert (
        len(distinct_pairs)
        == len(dict(distinct_pairs))
        == len({fingerprint for _, fingerprint in distinct_pairs})
    )
    assert {len(row.fingerprint) for row in rows} == {512}
    assert not any(
        operator in get_physical_plan(fingerprints_df)
        for operator in ("Python", "Arrow", "Pandas")
    )
    assert compute_fingerprints(corpus([])).isEmpty()
