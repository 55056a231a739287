from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id

from stewardry.llm.packing import DeficitRoundRobin, assemble_sequences, pack_pieces
from stewardry.llm.queries import mixture_packing
from stewardry.llm.running_sums import ROWS_PER_CHUNK
from stewardry.llm.tokens import vocabulary_file
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.documents import Document, generate_text, read_corpus

VOCABULARY_FILE = "word_bpe_49k.json"


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 60), st.integers(1, 9)), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_positions_match_simulated_deficit_round_robin(queues, packet_size):
    sizes, weights = zip(*queues)
    schedule = DeficitRoundRobin(sizes, weights, 12, packet_size)
    served = [0] * len(sizes)
    deficits = [0] * len(sizes)
    order = []
    while len(order) < sum(sizes):
        for queue, size in enumerate(sizes):
            deficits[queue] += schedule.quanta[queue]
            while deficits[queue] >= schedule.packet_cost and served[queue] < size:
                order += [
                    (queue, offset)
                    for offset in range(
                        served[queue], min(size, served[queue] + packet_size)
                    )
                ]
                served[queue] += packet_size
                deficits[queue] -= schedule.packet_cost
    assert schedule.positions(
        *np.array(order, np.int64).reshape(-1, 2).T
    ).tolist() == list(range(len(order)))


def test_packs_each_token_once_and_fills_all_but_last_sequence(
    spark, any_corpus_dir, plain_ids
):
    encode = plain_ids(VOCABULARY_FILE)
    docs = [
        (doc.doc_id, np.array([*encode(doc.text), 2], "<u4"))
        for doc in read_corpus(any_corpus_dir)
    ]
    ids_by_key = {(i, len(ids)): ids for i, ids in docs}
    doc_counts = Counter((i, len(ids)) for i, ids in docs)
    coverage = {key: np.zeros(key[1], int) for key in ids_by_key}
    position = 0
    for piece in sorted(
        collect_rows(mixture_packing(spark, any_corpus_dir)),
        key=lambda p: (p.sequence_id, p.offset),
    ):
        key, span = (piece.doc_id, piece.doc_tokens), slice(
            piece.start, piece.start + piece.length
        )
        assert piece.ids_crc32 == crc32(ids_by_key[key][span].tobytes())
        assert (piece.sequence_id, piece.offset) == divmod(
            position, 4096
        ) and 0 < piece.length <= 4096 - piece.offset
        coverage[key][span] += 1
        position += piece.length
    assert all((counts == doc_counts[key]).all() for key, counts in coverage.items())


@pytest.fixture(scope="module")
def mixed(corpus):
    sources = ["web"] * 6 + ["books"] * 2 + ["news", None]
    return corpus(
        [
            Document(i, generate_text(i, 40 + i % 90), source=sources[i % 10])
            for i in range(400)
        ]
    )


def shares_by_sequence(pieces) -> list[Counter]:
    token_counts = defaultdict(Counter)
    for piece in collect_rows(pieces):
        token_counts[piece.sequence_id][piece.source] += piece.length
    return [token_counts[sequence_id] for sequence_id in range(len(token_counts))]


def test_sequences_match_corpus_source_mix_without_cumulative_drift(mixed):
    token_counts = shares_by_sequence(
        pack_pieces(mixed, vocabulary_file(VOCABULARY_FILE), 2, 500, packet_tokens=1)
    )
    corpus_counts = sum(token_counts, Counter())
    running_counts = Counter()
    for n_sequences, counts in enumerate(token_counts[:-1], 1):
        running_counts += counts
        for source, n_tokens in corpus_counts.items():
            assert abs(counts[source] - 500 * n_tokens / corpus_counts.total()) <= 4
            assert (
                abs(
                    running_counts[source]
                    - 500 * n_sequences * n_tokens / corpus_counts.total()
                )
                <= 4
            )


def test_explicit_weights_apply_until_queue_is_exhausted(mixed):
    pieces = pack_pieces(
        mixed,
        vocabulary_file(VOCABULARY_FILE),
        2,
        512,
        {"news": 0.5},
        packet_tokens=4,
        max_queues=2,
    )
    news_counts = [counts["news"] for counts in shares_by_sequence(pieces)]
    exhausted_at = news_counts.index(0)
    assert (
        exhausted_at > 10
        and all(abs(n - 256) <= 12 for n in news_counts[: exhausted_at - 1])
        and not any(news_counts[exhausted_at:])
    )


def test_sequences_are_padded_and_independent_of_partitioning(mixed, setting):
    pieces = pack_pieces(mixed, vocabulary_file(VOCABULARY_FILE), 2, 512)
    sorted_pieces = sorted(
        collect_rows(pieces), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    stream = b"".join(piece.ids for piece in sorted_pieces)
    padded = b"".join(
        row.ids for row in sorted(collect_rows(assemble_sequences(pieces, 7, 512)))
    )
    assert padded == stream + b"\7\0\0\0" * (-len(stream) // 4 % 512)
    setting("spark.sql.shuffle.partitions", 3)
    assert_same_rows(
        pack_pieces(mixed.repartition(5), vocabulary_file(VOCABULARY_FILE), 2, 512),
        sorted_pieces,
    )


def test_rejects_weights_summing_to_more_than_one(mixed):
    with pytest.raises(ValueError, match="at most 1"):
        pack_pieces(
            mixed,
            vocabulary_file(VOCABULARY_FILE),
            2,
            weights={"web": 0.8, "news": 0.3},
        )


def test_skewed_duplicates_are_packed_across_partitions_without_gaps(
    one_row_very_often, plain_ids, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    pieces = pack_pieces(one_row_very_often, vocabulary_file(VOCABULARY_FILE), 2, 512)
    position = (col("sequence_id") * 512 + col("offset")).alias("position")
    actual = (
        pieces.select(position, "length", spark_partition_id())
        .toArrow()
        .sort_by("position")
    )
    positions, lengths, partition_ids = (column.to_numpy() for column in actual.columns)
    assert (positions + lengths == lengths.cumsum()).all()
    assert lengths.sum() == 2 * ROWS_PER_CHUNK * (
        len(plain_ids(VOCABULARY_FILE)("same text")) + 1
    )
    assert np.bincount(partition_ids).max() < len(partition_ids) / 2
