"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994).

A profile lists the most frequent character n-grams of length one to three, with spaces marking word boundaries.
A document is assigned the language whose profile has the smallest out-of-place distance from its own.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, row_number

from stewardry.llm.arrays import (
    SPACE,
    CharacterFilter,
    split_batches_by_bytes,
    decode_utf8,
    parent_indices,
    concat_ranges,
    find_runs,
)
from stewardry.llm.corpus import doc_id, text_bytes, use_small_batches

UNDETERMINED = "und"

_CHARACTERS_PER_BATCH = 1 << 18
_CODE_POINT_BITS = 21


def ngram_counts(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and their counts. ``code_points`` must start and end with a space.

    Each n-gram is encoded by packing its code points, left-aligned, into one integer.
    """
    if len(code_points) > _CHARACTERS_PER_BATCH:
        middle = len(code_points) // 2
        ngrams, counts = map(
            np.concatenate,
            zip(
                ngram_counts(code_points[: middle + 2]),
                ngram_counts(code_points[middle:]),
            ),
        )
        ngrams, ids = np.unique(ngrams, return_inverse=True)
        return ngrams, np.bincount(ids, counts).astype(np.int64)
    code_points = code_points.astype(np.int64)
    letter_idx = np.flatnonzero(code_points[1:-1] != SPACE)
    prev_char = code_points[letter_idx]
    letter = code_points[1:][letter_idx]
    next_char = code_points[2:][letter_idx]
    trigrams = (prev_char << _CODE_POINT_BITS | letter) << _CODE_POINT_BITS | next_char
    bigrams = (letter << _CODE_POINT_BITS | next_char) << _CODE_POINT_BITS
    ngrams = np.concatenate(
        (
            letter << 2 * _CODE_POINT_BITS,
            bigrams,
            (trigrams - next_char)[prev_char == SPACE],
            trigrams,
        )
    )
    ngrams.sort()
    starts, counts = find_runs(ngrams)
    return ngrams[starts], counts


@dataclass(frozen=True)
class LanguageProfiles:
    """Profile entries for all languages, sorted by n-gram. Each entry has a language index and a zero-based rank."""

    languages: tuple[str, ...]
    size: int
    ngrams: np.ndarray
    language: np.ndarray
    rank: np.ndarray

    def closest(
        self, code_points: np.ndarray, doc_profile_size: int
    ) -> tuple[str, float]:
        """Return the closest language and its similarity score, 1 - distance / maximum possible distance."""
        ngrams, counts = ngram_counts(code_points)
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        doc_profile = ngrams[np.argsort(-counts, kind="stable")[:doc_profile_size]]
        match_starts = np.searchsorted(self.ngrams, doc_profile)
        match_counts = np.searchsorted(self.ngrams, doc_profile, "right") - match_starts
        entry_idx = concat_ranges(match_starts, match_counts)
        # An n-gram missing from a profile gets the maximum out-of-place penalty, which is the profile size.
        rank_scores = np.maximum(
            0, self.size - np.abs(self.rank[entry_idx] - parent_indices(match_counts))
        )
        language_scores = np.bincount(
            self.language[entry_idx], rank_scores, len(self.languages)
        )
        best_idx = int(language_scores.argmax())
        return self.languages[best_idx], language_scores[best_idx] / (
            self.size * len(doc_profile)
        )

    def prediction(self, doc_profile_size: int = 400) -> Column:
        """Return a (lang, score) struct for the ``text`` column, with a score from 0 to 1.

        The result is ('und', 0) if the text has no letters or no languages were learned. Ties in n-gram frequency
        are broken by code point, and ties between languages by name.
        """

        @arrow_udf("lang string, score double")
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            letter_filter = CharacterFilter(str.isalpha)
            for texts in batches:
                predictions = [
                    self.closest(letter_filter(f" {text.lower()} "), doc_profile_size)
                    for text in decode_utf8(texts)
                ]
                yield pa.array(
                    predictions, pa.struct({"lang": pa.string(), "score": pa.float64()})
                )

        return predict(text_bytes())


def learn_profiles(
    docs: DataFrame, size: int = 2000, max_languages: int = 1000
) -> LanguageProfiles:
    """Build a profile of the ``size`` most frequent n-grams per ``lang``, across all texts. Null labels are skipped.

    The profiles are sent to every task, so a ValueError is raised if their total size exceeds that of
    ``max_languages`` full profiles.
    """
    use_small_batches(docs.sparkSession)

    def count_ngrams_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        letter_filter = CharacterFilter(str.isalpha)
        for batch in split_batches_by_bytes(batches, "data"):
            for lang in batch["lang"].unique():
                texts = decode_utf8(batch["data"].filter(pc.equal(batch["lang"], lang)))
                ngrams, counts = ngram_counts(
                    letter_filter(f" {' '.join(texts).lower()} ")
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(ngrams)),
                        "ngram": ngrams,
                        "count": counts,
                    }
                )

    labelled_df = docs.select(
        col("lang").cast("string"), text_bytes().alias("data")
    ).dropna()
    partial_counts_df = labelled_df.mapInArrow(
        count_ngrams_by_language, "lang string, ngram bigint, count bigint"
    )
    totals_df = partial_counts_df.groupBy("lang", "ngram").agg(
        F.sum("count").alias("count")
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "ngram"))
    ranked_df = totals_df.select("ngram", "lang", rank.alias("rank")).filter(
        col("rank") <= size
    )
    entries = ranked_df.limit(size * max_languages + 1).toArrow().sort_by("ngram")
    if len(entries) > size * max_languages:
        raise ValueError(f"there are more than {max_languages} languages")
    ngrams, labels, ranks = (column.to_numpy() for column in entries.columns)
    languages, language_ids = np.unique(labels, return_inverse=True)
    return LanguageProfiles(tuple(languages), size, ngrams, language_ids, ranks - 1)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Predict each row's language from its text alone, returning doc_id, lang_pred and score."""
    use_small_batches(docs.sparkSession)
    predictions_df = docs.select(doc_id(), profiles.prediction().alias("found"))
    return predictions_df.select(
        "doc_id", col("found.lang").alias("lang_pred"), "found.score"
    )


def filter_identified_languages(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = 0.2
) -> DataFrame:
    """Return the unmodified rows whose text has letters and scores at least ``min_score`` for a learned language."""
    use_small_batches(docs.sparkSession)
    prediction = profiles.prediction()
    return docs.filter(
        (prediction["lang"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )
