"""Turn raw documents into training sequences: filter, deduplicate, decontaminate, mask PII and pack.

Each stage is a function of (spark, docs, sf_dir), where ``sf_dir`` is the data directory, and processes the full output
of the previous stage. All stages except the last preserve the input columns. Every stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from stewardry.llm.corpus import (
    unused_column_name,
    read_documents,
    materialize_to_parquet,
)
from stewardry.llm.decontamination import drop_contaminated
from stewardry.llm.language_id import filter_identified_languages, learn_profiles
from stewardry.llm.pii import mask_pii
from stewardry.llm.queries import read_benchmark, training_pieces
from stewardry.llm.simhash import drop_near_duplicates
from stewardry.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match no labelled language or contain no letters. Drops all rows if none is labelled."""
    return filter_identified_languages(docs, learn_profiles(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in the data directory."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def mask_private_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars`` where the text changed. No rows are dropped."""
    original_col = unused_column_name(docs, "original")
    masked_df = mask_pii(docs.withColumn(original_col, col("text")))
    if "n_chars" in docs.columns:
        n_chars = when(col("text") != col(original_col), length("text")).otherwise(
            col("n_chars")
        )
        masked_df = masked_df.withColumn("n_chars", n_chars)
    return masked_df.drop(original_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into 4096-token sequences and return one row per piece."""
    return training_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii", mask_private_spans),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory, materializing each result to shared storage."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data).write.parquet(options.output)
