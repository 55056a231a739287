"""Jobs that run the corpus operators on a data directory, with production settings and compact results.

Each job reads all of ``documents.parquet``. Where an operator returns text or token ids, its job returns their
digests, so two runs can be compared without transferring the corpus.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    sha2,
    size,
    substring_index,
    transform,
)

from stewardry.llm import pii
from stewardry.llm.corpus import doc_id, in_fold, read_documents, text_bytes
from stewardry.llm.decontamination import MEASURES, find_leaks, split_completion
from stewardry.llm.language_id import identify_languages, learn_profiles
from stewardry.llm.language_model import InterpolatedModel
from stewardry.llm.packing import pack_pieces
from stewardry.llm.repeats import remove_repeats
from stewardry.llm.sharding import write_shards
from stewardry.llm.simhash import near_duplicate_groups
from stewardry.llm.token_store import read_tokens, write_tokens
from stewardry.llm.tokens import vocabulary_file
from stewardry.sources.scratch import make_scratch_path
from stewardry.sources.tables import read_with_inferred_schema


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items in a data directory as (item_id, question, answer)."""
    return split_completion(read_with_inferred_schema(spark, data_dir, "benchmark"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash over 4-word shingles and the smallest id in its near-duplicate group.

    Groups are the connected components of documents linked by a Hamming distance of at most 4.
    """
    groups = near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=4, radius=4
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII span count per base kind, a digest of those spans, and all spans as kind:start:end."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    base_kinds = [recognizer.kind for recognizer in pii.BASE_RECOGNIZERS]
    return pii.find_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and spans covered by repeated 400-byte substrings, and hash the remaining text."""
    return remove_repeats(read_documents(spark, data_dir), window=400).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 4096-token sequences that match the source mix; return each piece's position and checksum."""
    pieces = pack_pieces(
        docs,
        vocabulary_file("word_bpe_49k.json", tokenizer_dir),
        end_id=2,
        sequence_tokens=4096,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def mixture_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run ``training_pieces`` on all documents."""
    return training_pieces(read_documents(spark, data_dir), tokenizer_dir)


def grammar_token_store(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, then read back each document's offset, token count and checksum."""
    path = path or make_scratch_path(spark, "token-store")
    vocabulary = vocabulary_file("byte_bpe_50k.json", tokenizer_dir)
    write_tokens(
        read_with_inferred_schema(spark, data_dir, "documents"),
        path,
        vocabulary,
        end_id=0,
    )
    return read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def interpolated_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with trigram and add-one smoothed unigram models, both trained on 6/7 of the corpus."""
    scores = InterpolatedModel(
        read_documents(spark, data_dir), trains=~in_fold(2, 7)
    ).scores()
    held_out = (~col("trains")).alias("held_out")
    base_score = col("unigram_score").alias("base_score")
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", "train_tokens", base_score, "score"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with profiles trained on 3/4 of the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    predictions = identify_languages(docs, learn_profiles(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def extendible_shards(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    max_bytes: int = 16 << 20,
) -> DataFrame:
    """Write all documents to shards of up to ``max_bytes`` of text, then read back each document's shard and size."""
    docs = read_with_inferred_schema(spark, data_dir, "documents")
    shards = write_shards(docs, path or make_scratch_path(spark, "shards"), max_bytes)
    depth = length(substring_index("shard", "-", 1)) - 1
    n_bytes = length(text_bytes()).cast("bigint")
    return shards.select(
        doc_id(), "shard", depth.alias("depth"), n_bytes.alias("n_bytes")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked item ids, and their maximum score and overlaps (0 if none)."""
    return find_leaks(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    ).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        col("leaks.item_id").alias("item_ids"),
        *(
            coalesce(array_max(f"leaks.{name}"), lit(0.0)).alias(name)
            for name in MEASURES
        ),
    )
