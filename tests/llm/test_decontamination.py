from collections import Counter
from math import log
from pathlib import Path
from statistics import mean

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stewardry.llm.bm25 import Bm25Index
from stewardry.llm.decontamination import LeakCriteria, drop_contaminated, find_leaks
from stewardry.llm.queries import benchmark_leaks
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.documents import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    generate_text,
    read_corpus,
)

ITEM_SCHEMA = "item_id bigint, question string, answer string"
_TERMS = st.integers(0, 14)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.lists(_TERMS, min_size=1, max_size=8), min_size=1, max_size=25),
    st.lists(st.sets(_TERMS), max_size=6),
    st.sampled_from([0.13, 0.41, 0.77, 1.0]),
    st.integers(1, 8),
)
def test_wand_search_matches_exhaustive_scoring(
    entries, queries, threshold, block_size
):
    doc_freq = Counter(term for entry in entries for term in set(entry))
    avg_length = mean(map(len, entries))

    def bm25(query: set, entry: list) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * len(entry) / avg_length)
        idf = {
            term: log(
                1 + (len(entries) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            for term in query
        }
        return sum(
            idf[term] * entry.count(term) * 2.2 / (entry.count(term) + length_norm)
            for term in query
        )

    scores = [
        (q, e, bm25(query, entry) / bm25(set(entry), entry))
        for q, query in enumerate(queries)
        for e, entry in enumerate(entries)
    ]
    index = Bm25Index(
        np.concatenate(entries), np.array(list(map(len, entries))), block_size
    )
    pairs = [
        (q, term)
        for q, query in enumerate(queries)
        for term in query
        if term in doc_freq
    ]
    hits = index.search(*np.array(pairs, np.int64).reshape(-1, 2).T, threshold)
    assert_same_rows(
        zip(*(column.tolist() for column in hits)),
        [row for row in scores if row[2] >= threshold - 1e-9],
    )


def test_flags_verbatim_leaks_with_at_most_one_false_positive(spark, sample_dir):
    items = pq.read_table(Path(sample_dir, "benchmark.parquet")).to_pylist()
    texts = {doc.doc_id: doc.text.casefold() for doc in read_corpus(sample_dir)}
    expected = {
        (i, item["item_id"])
        for item in items
        for i, text in texts.items()
        if item["text"].casefold() in text
    }
    rows = collect_rows(benchmark_leaks(spark, sample_dir))
    actual = {(row.doc_id, item_id) for row in rows for item_id in row.item_ids}
    assert len(rows) == len(texts) and all(
        row.contaminated == bool(row.item_ids) for row in rows
    )
    assert len(expected) >= 10 and expected <= actual and len(actual - expected) <= 1


@pytest.mark.parametrize("index_bytes", [1 << 20, 4000])
def test_detects_question_and_answer_overlap_at_any_offset(corpus, frame, index_bytes):
    question = generate_text("question", 40)
    answer = generate_text("answer", 10)
    long_question = generate_text("long", 300)
    distractors = [(i, generate_text(f"item {i}", 30), None) for i in range(10, 60)]
    items = frame(
        ITEM_SCHEMA,
        [
            (1, question, answer),
            (1, question, answer),
            (2, long_question, "42"),
            (3, "th", ""),
            *distractors,
        ],
    )
    cases = [
        (
            f"{generate_text(offset, offset)} {question} {answer} {generate_text(-offset, 99)}",
            [(1, 1.0, 1.0)],
        )
        for offset in range(0, 140, 9)
    ]
    cases += [
        (question.upper().replace(" ", "!, "), [(1, 1.0, 0.0)]),
        (" ".join(question.split()[:30]), [(1, 0.75, 0.0)]),
        (" ".join(long_question.split()[103:133]), [(2, 0.1, 0.0)]),
        (
            f"{generate_text(1, 5000)} {long_question}. The answer is 42.",
            [(2, 1.0, 1.0)],
        ),
        (" ".join(sorted(question.split())), []),
        (f"{generate_text(2, 50)} {answer}", []),
        (None, []),
    ]
    docs = corpus(make_documents(text for text, _ in cases))
    criteria = LeakCriteria(index_bytes=index_bytes)
    leaks = (
        find_leaks(docs, items, criteria)
        .selectExpr("doc_id", "inline(leaks)")
        .drop("score")
    )
    assert_same_rows(
        leaks,
        [(i, *leak) for i, (_, expected) in enumerate(cases) for leak in expected],
    )
    assert_same_rows(
        drop_contaminated(docs, items, criteria),
        docs.filter(f"doc_id >= {len(cases) - 3}"),
    )


@pytest.mark.parametrize("docs", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
@pytest.mark.parametrize(
    "items",
    [[], [(1, None), (2, "?!")], [(None, generate_text("repeated row", 30))]],
    ids=len,
)
def test_handles_edge_case_documents_and_benchmark_items(
    spark, corpus_folder, docs, items
):
    actual = benchmark_leaks(spark, corpus_folder(docs, items)).select(
        "doc_id", "contaminated"
    )
    assert_same_rows(
        actual, [(doc.doc_id, doc.doc_id == 2 and len(items) == 1) for doc in docs]
    )
