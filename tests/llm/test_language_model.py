from collections import Counter
from math import log10
from random import Random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from stewardry.llm import language_model
from stewardry.llm.corpus import in_fold, read_documents
from stewardry.llm.language_model import InterpolatedModel, fit_mixture_weights
from stewardry.llm.queries import interpolated_lm_scores
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.documents import make_documents, read_corpus


def extract_ngrams(text: str) -> list[list[tuple]]:
    """Return the unigram, bigram and trigram ending at each token."""
    words = ["start", "start", *text.encode().lower().split(), "end"]
    return [
        [tuple(words[i - n : i + 1]) for n in range(3)] for i in range(2, len(words))
    ]


def count(texts) -> tuple[Counter, Counter]:
    ngrams = [
        ngram
        for text in texts
        for token_ngrams in extract_ngrams(text)
        for ngram in token_ngrams
    ]
    return Counter(ngrams), Counter(ngram[:-1] for ngram in ngrams)


def is_held_out(doc) -> bool:
    return doc.doc_id is not None and crc32(str(doc.doc_id).encode()) % 7 == 2


def estimates(
    ngrams, counts, vocab_size: int, deleted=(Counter(), Counter())
) -> tuple[int, list[float]]:
    context_counts = [
        counts[1][ngram[:-1]] - deleted[1][ngram[:-1]] for ngram in ngrams
    ]
    nonzero_counts = [n for n in context_counts if n]
    probs = [
        (counts[0][ngram] - deleted[0][ngram]) / max(n, 1)
        for ngram, n in zip(ngrams, context_counts)
    ]
    return 64 * len(nonzero_counts) + (nonzero_counts or [0])[-1].bit_length(), [
        1 / (vocab_size + 1),
        *probs,
    ]


def test_token_counts_and_add_one_scores_match_reference(spark, any_corpus_dir):
    docs = read_corpus(any_corpus_dir)
    counts = Counter(
        ngrams[0]
        for doc in docs
        if not is_held_out(doc)
        for ngrams in extract_ngrams(doc.text)
    )
    total, expected = counts.total(), []
    for doc in docs:
        freqs = [counts[ngrams[0]] for ngrams in extract_ngrams(doc.text)]
        unigram_score = sum(
            log10((freq + 1) / (total + len(counts) + 1)) for freq in freqs
        )
        expected.append(
            (
                doc.doc_id,
                is_held_out(doc),
                len(freqs),
                sum(map(bool, freqs)),
                total,
                unigram_score,
            )
        )
    actual = collect_rows(interpolated_lm_scores(spark, any_corpus_dir))
    assert_same_rows([row[:-1] for row in actual], expected)
    assert all(-np.inf < row.score <= 0 for row in actual)


def test_model_matches_reference_and_beats_unigram_baseline_on_held_out_text(
    spark, small_dir
):
    docs = read_corpus(small_dir)
    train_texts = [doc.text for doc in docs if not is_held_out(doc)]
    counts = count(train_texts)
    vocab_size = sum(len(ngram) == 1 for ngram in counts[0])
    model = InterpolatedModel(read_documents(spark, small_dir), ~in_fold(2, 7))

    def score(text: str) -> float:
        token_estimates = (
            estimates(ngrams, counts, vocab_size) for ngrams in extract_ngrams(text)
        )
        return sum(
            log10(model.weights[bucket] @ probs) for bucket, probs in token_estimates
        )

    actual = collect_rows(model.scores())
    assert_same_rows(
        [(row.doc_id, row.score) for row in actual],
        [(doc.doc_id, score(doc.text)) for doc in docs],
    )
    assert sum(row.score - row.unigram_score for row in actual if not row.trains) > 0

    per_doc_counts = ((text, count([text])) for text in train_texts)
    leave_one_out = (
        estimates(ngrams, counts, vocab_size, doc_counts)
        for text, doc_counts in per_doc_counts
        for ngrams in extract_ngrams(text)
    )
    buckets, probs = zip(*leave_one_out)
    unrounded_weights = fit_mixture_weights(
        np.array(buckets), np.array(probs).T, np.ones(len(buckets))
    )
    assert np.abs(model.weights - unrounded_weights).max() < 0.03


def test_expectation_maximisation_recovers_true_mixture_weights():
    probs = np.array([[0.25] * 4, [0.7, 0.1, 0.1, 0.1], [0, 0, 0.5, 0.5]])
    weights = fit_mixture_weights(
        np.full(4, 130), probs, 1e6 * (np.array([0.2, 0.5, 0.3]) @ probs), steps=2000
    )
    assert weights[130] == pytest.approx([0.2, 0.5, 0.3], abs=0.01)
    assert weights[0].tolist() == [1, 0, 0] and weights[64].tolist() == [0.5, 0.5, 0]


def test_text_probabilities_sum_to_one(corpus):
    rng = Random(1)
    train_texts = [" ".join("a" * rng.choice([0, 0, 0, 0, 1, 2])) for _ in range(300)]
    # 'z' represents all out-of-vocabulary words. Texts longer than nine words have negligible probability.
    all_texts = [
        " ".join(f"{bits:b}"[1:]).replace("0", "a").replace("1", "z")
        for bits in range(1, 1024)
    ]
    scores = InterpolatedModel(
        corpus(make_documents(train_texts + all_texts)), col("doc_id") < 300
    ).scores()
    assert (
        0.995
        < sum(10**row.score for row in collect_rows(scores) if not row.trains)
        <= 1
    )


def test_scores_are_zero_without_training_rows(corpus):
    scores = InterpolatedModel(
        corpus(make_documents(["a b", None])), lit(None), order=2
    ).scores()
    assert_same_rows(
        scores, [(0, False, 3, 0, 0.0, 0.0, 0), (1, False, 1, 0, 0.0, 0.0, 0)]
    )


def test_relayed_lookups_do_not_change_scores(spark, small_dir, monkeypatch):
    direct_scores = collect_rows(interpolated_lm_scores(spark, small_dir))
    monkeypatch.setattr(language_model, "BLOCKS_PER_RELAY", 3)
    assert_same_rows(interpolated_lm_scores(spark, small_dir), direct_scores)
