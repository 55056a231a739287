from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from stewardry.llm.running_sums import ROWS_PER_CHUNK
from stewardry.llm.tokens import vocabulary_file
from stewardry.sources.tables import read_with_inferred_schema
from tests.llm.documents import EDGE_CASE_DOCUMENTS, write_corpus


@pytest.fixture(scope="session")
def corpus_folder(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes a data directory from documents and benchmark items."""
    return lambda *tables: write_corpus(tmp_path_factory.mktemp("corpus"), *tables)


@pytest.fixture(scope="session")
def corpus(spark, corpus_folder) -> Callable[..., DataFrame]:
    """Return a factory that creates a DataFrame of documents."""
    return lambda docs: read_with_inferred_schema(
        spark, corpus_folder(docs), "documents"
    )


@pytest.fixture(scope="session")
def one_row_very_often(spark) -> DataFrame:
    """Return a skewed corpus: two chunks' worth of documents with identical text, 90% of which share one ID."""
    df = spark.range(0, 2 * ROWS_PER_CHUNK, numPartitions=16)
    return df.selectExpr(
        "IF(id % 10 = 0, id, 7) AS doc_id", "'same text' AS text", "'web' AS source"
    )


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def any_corpus_dir(request, small_dir, corpus_folder) -> str:
    return (
        small_dir
        if request.param == "sample"
        else corpus_folder(EDGE_CASE_DOCUMENTS if request.param == "odd" else [])
    )


@pytest.fixture(scope="session")
def plain_ids() -> Callable[[str], Callable[[str], list[int]]]:
    """Return a factory that maps a vocabulary name to a reference encoder calling ``tokenizers`` on the full text."""

    def make_encoder(name: str) -> Callable[[str], list[int]]:
        tokenizer = Tokenizer.from_file(vocabulary_file(name).removeprefix("file://"))
        tokenizer.encode_special_tokens = True
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids

    return make_encoder
