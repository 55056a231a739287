from itertools import accumulate
from pathlib import Path
from zlib import crc32

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from stewardry.llm.grammar import re_pair
from stewardry.llm.queries import grammar_token_store
from stewardry.llm.token_store import read_token_range, read_tokens, write_tokens
from stewardry.llm.tokens import vocabulary_file
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.documents import make_documents, generate_text, read_corpus

VOCABULARY_FILE = "byte_bpe_50k.json"


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 3), max_size=80),
    st.integers(1, 6),
    st.integers(0, 99),
    st.integers(0, 500),
)
def test_compression_round_trips_for_any_range(pattern, n_repeats, start, stop):
    ids = pattern * n_repeats
    grammar = re_pair(np.array(ids, np.int64), min_count=2)
    assert grammar.decode().tolist() == ids
    assert grammar.decode(start, stop).tolist() == ids[start:stop]


def test_re_pair_builds_nested_rules_from_most_frequent_pairs():
    grammar = re_pair(np.array([1, 2, 3, 0, 1, 2, 3, 4, 1, 2]), min_count=2)
    assert grammar.rules.tolist() == [[1, 2], [5, 3]]
    assert grammar.expansion_lengths.tolist() == [2, 3]
    assert grammar.symbols.tolist() == [6, 0, 6, 4, 5]


def test_repeated_token_compresses_to_logarithmic_size():
    grammar = re_pair(np.full(100_000, 70_000))
    assert len(grammar.rules) + len(grammar.symbols) < 40


def test_documents_round_trip_in_doc_id_order(spark, any_corpus_dir, plain_ids):
    encode = plain_ids(VOCABULARY_FILE)
    docs = [
        (doc.doc_id, np.array([*encode(doc.text), 0], "<u4"))
        for doc in read_corpus(any_corpus_dir)
    ]
    actual = sorted(
        collect_rows(grammar_token_store(spark, any_corpus_dir)),
        key=lambda row: row.start,
    )
    expected = [(i, len(ids), crc32(ids.tobytes())) for i, ids in docs]
    assert_same_rows(
        [(row.doc_id, row.n_tokens, row.ids_crc32) for row in actual], expected
    )
    assert [row.doc_id for row in actual] == sorted(
        (i for i, _ in docs), key=lambda i: (i is not None, i)
    )
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(row.n_tokens for row in actual)
    )


def test_reads_token_ranges_across_shards_and_partitions(
    spark, corpus, plain_ids, tmp_path, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    texts = [generate_text(i, 2000 if i == 2 else 100) for i in range(80)]
    path = str(tmp_path / "store")
    encode = plain_ids(VOCABULARY_FILE)
    write_tokens(
        corpus(make_documents(texts)[::-1]),
        path,
        vocabulary_file(VOCABULARY_FILE),
        0,
        shard_tokens=600,
    )
    stream = np.array([token for text in texts for token in (*encode(text), 0)], "<u4")
    for start, stop in [
        (0, 1),
        (700, 703),
        (2500, 2600),
        (1500, 9000),
        (len(stream) - 2, len(stream) + 9),
        (5, 5),
    ]:
        chunks = sorted(collect_rows(read_token_range(spark, path, start, stop)))
        assert b"".join(ids for _, ids in chunks) == stream[
            start:stop
        ].tobytes() and all(ids for _, ids in chunks)


def test_duplicate_documents_compress_well(corpus, plain_ids, tmp_path):
    text = generate_text(1, 1000)
    write_tokens(
        corpus(make_documents([text] * 60)),
        str(tmp_path / "store"),
        vocabulary_file(VOCABULARY_FILE),
        0,
    )
    stored_bytes = sum(
        file.stat().st_size for file in Path(tmp_path, "store").glob("*.parquet")
    )
    assert stored_bytes < 60 * 2 * len(plain_ids(VOCABULARY_FILE)(text)) / 10


def test_skewed_duplicates_are_written_in_order_across_partitions(
    spark, one_row_very_often, tmp_path, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    path = str(tmp_path / "store")
    write_tokens(one_row_very_often, path, vocabulary_file(VOCABULARY_FILE), 0)
    partition_sizes = [
        size
        for _, size in collect_rows(
            spark.read.parquet(path).groupBy("part").sum("n_tokens")
        )
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 2
    stored_doc_ids = [
        doc_id
        for _, doc_id in sorted(
            collect_rows(read_tokens(spark, path).select("start", "doc_id"))
        )
    ]
    assert stored_doc_ids == sorted(
        row.doc_id for row in collect_rows(one_row_very_often)
    )
