from collections import Counter, defaultdict
from statistics import mean
from zlib import crc32

import pytest

from stewardry.llm.language_id import (
    identify_languages,
    filter_identified_languages,
    learn_profiles,
)
from stewardry.llm.queries import language_predictions
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.documents import Document, make_documents, generate_text, read_corpus


def count_ngrams(text: str) -> Counter:
    words = (
        f" {word} "
        for word in "".join(c if c.isalpha() else " " for c in text.lower()).split()
    )
    ngrams = (
        word[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram != " ")


def rank_ngrams(counts: Counter, top_k: int) -> dict[str, int]:
    return {
        ngram: rank
        for rank, ngram in enumerate(
            sorted(counts, key=lambda g: (-counts[g], g))[:top_k]
        )
    }


def is_held_out(doc) -> bool:
    return doc.doc_id is not None and crc32(str(doc.doc_id).encode()) % 4 == 2


def test_predictions_match_reference_out_of_place_distance(spark, any_corpus_dir):
    docs = read_corpus(any_corpus_dir)
    counts_by_lang = defaultdict(Counter)
    for doc in docs:
        if doc.lang and not is_held_out(doc):
            counts_by_lang[doc.lang].update(count_ngrams(doc.text))
    profiles = {
        lang: rank_ngrams(counts, 2000) for lang, counts in counts_by_lang.items()
    }

    def predict(text: str) -> tuple[str, float]:
        doc_profile = rank_ngrams(count_ngrams(text), 400)
        distance, lang = min(
            (
                sum(
                    abs(ranks[g] - rank) if g in ranks else 2000
                    for g, rank in doc_profile.items()
                ),
                lang,
            )
            for lang, ranks in profiles.items()
        )
        return (
            (lang, 1 - distance / (2000 * len(doc_profile)))
            if doc_profile
            else ("und", 0.0)
        )

    expected = [(doc.doc_id, is_held_out(doc), *predict(doc.text)) for doc in docs]
    assert_same_rows(language_predictions(spark, any_corpus_dir), expected)


def test_held_out_predictions_are_accurate_without_label_or_source_leakage(
    spark, sample_dir, corpus_folder
):
    docs = read_corpus(sample_dir)
    predictions = collect_rows(language_predictions(spark, sample_dir))
    labels = {doc.doc_id: doc.lang for doc in docs}
    assert (
        mean(row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out)
        >= 0.98
    )
    masked_docs = [
        doc._replace(lang="xx" if is_held_out(doc) else doc.lang, source=None)
        for doc in docs
    ]
    assert_same_rows(
        language_predictions(spark, corpus_folder(masked_docs)), predictions
    )


def test_filters_out_texts_without_letters_or_in_unseen_scripts(corpus):
    profiles = learn_profiles(
        corpus(
            [
                Document(i, generate_text(i, 500, lang), lang)
                for i, lang in enumerate(("en", "fi"))
            ]
        )
    )
    docs = corpus(
        make_documents(
            [
                generate_text(5, 3),
                generate_text(6, 50, "fi").upper(),
                generate_text(7, 50, "el"),
                "123 !",
                "",
                None,
            ]
        )
    )
    assert_same_rows(
        filter_identified_languages(docs, profiles), docs.filter("doc_id < 2")
    )


def test_ties_break_alphabetically_and_empty_profiles_predict_undetermined(corpus):
    docs = corpus([Document(1, "same", "b"), Document(2, "same", "a")])
    assert_same_rows(
        identify_languages(docs, learn_profiles(docs)), [(1, "a", 1.0), (2, "a", 1.0)]
    )
    assert_same_rows(
        identify_languages(docs, learn_profiles(corpus([]))),
        [(1, "und", 0.0), (2, "und", 0.0)],
    )
    with pytest.raises(ValueError, match="more than 1 languages"):
        learn_profiles(docs, size=5, max_languages=1)
