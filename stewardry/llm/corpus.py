"""Corpus reader, plus the column expressions and materialization helpers shared by the corpus operators."""

import pickle
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    md5,
    unhex,
    xxhash64,
)

from stewardry.operators.joins import spread
from stewardry.sources.scratch import materialize
from stewardry.sources.tables import read_with_inferred_schema

# Bytes of text that a Python task processes per batch. Its working arrays use about 50 times as much memory.
BATCH_BYTES = 2 << 20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table. A single file may have only one row group, so it is repartitioned across all cores."""
    docs = read_with_inferred_schema(spark, data_dir, "documents")
    return spread(docs, ["doc_id", "text"]) if len(docs.inputFiles()) == 1 else docs


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def text_bytes() -> Column:
    """Return the text column as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def row_key() -> Column:
    """Return a 16-byte join key hashed from the id and text. Including the id avoids skew from duplicate texts."""
    return unhex(md5(concat_ws(":", "doc_id", xxhash64(text_or_empty()))))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of the id string modulo ``num_folds`` equals ``fold``. Null ids are in no fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(False))


def unused_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def use_small_batches(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to ``BATCH_BYTES``, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def materialize_to_parquet(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back, cleaning up the upstream shuffle files."""
    with _temporary_conf(df.sparkSession, _MATERIALIZE_CONF):
        return materialize(df, label)


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def shared(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size, pickling its class by value. A plain broadcast pickles it by reference."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


@dataclass
class _CloudpickleWrapper:
    value: object

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)
