from collections import Counter
from pathlib import Path

from pyspark.sql.functions import spark_partition_id

from stewardry.llm import sharding
from stewardry.llm.queries import extendible_shards
from stewardry.llm.sharding import assign_shards, find_document, write_shards
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.documents import Document, make_documents, generate_text, read_corpus


def test_shards_respect_size_limit_without_unnecessary_splits(spark, any_corpus_dir):
    max_bytes = 20_000
    rows = collect_rows(extendible_shards(spark, any_corpus_dir, max_bytes=max_bytes))
    expected = [
        (doc.doc_id, len(doc.text.encode())) for doc in read_corpus(any_corpus_dir)
    ]
    assert_same_rows([(row.doc_id, row.n_bytes) for row in rows], expected)
    rows_per_shard = Counter(row.shard for row in rows)
    for shard, n_rows in rows_per_shard.items():
        assert (
            n_rows == 1
            or sum(row.n_bytes for row in rows if row.shard == shard) <= max_bytes
        )
        assert (
            shard == "b"
            or sum(row.n_bytes for row in rows if row.shard.startswith(shard[:-1]))
            > max_bytes
        )
        assert [other for other in rows_per_shard if other.startswith(shard)] == [shard]


def test_splits_duplicate_ids_by_text_and_duplicate_rows_into_pages(corpus):
    null_id_docs = [Document(None, f"{i:60}") for i in range(6)]
    docs = corpus([*[Document(1, "x" * 40)] * 5, *null_id_docs, Document(2, "y" * 150)])
    sizes = collect_rows(
        assign_shards(docs, 100)
        .selectExpr("shard", "length(text) AS size")
        .groupBy("shard")
        .sum("size")
    )
    assert sorted(size for _, size in sizes) == [40, *[60] * 6, 80, 80, 150]
    assert sorted(
        shard.partition("-")[2] for shard, size in sizes if size in (40, 80)
    ) == ["", "1", "2"]


def test_corpus_growth_only_splits_shards_regardless_of_directory_broadcast(
    corpus, monkeypatch, setting
):
    docs = corpus(make_documents(generate_text(i, 20) for i in range(300)))
    before = dict(
        collect_rows(
            assign_shards(docs.filter("doc_id < 250"), 2000).select("doc_id", "shard")
        )
    )
    monkeypatch.setattr(sharding, "BROADCAST_ROWS", 0)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    after = dict(
        collect_rows(
            assign_shards(docs, 2000, column="bucket").select("doc_id", "bucket")
        )
    )
    assert all(after[i].startswith(shard) for i, shard in before.items())
    assert 0 < sum(after[i] != shard for i, shard in before.items()) < 200


def test_write_preserves_all_columns_and_lookup_prunes_other_shards(corpus, tmp_path):
    docs = corpus(make_documents(generate_text(i, 20) for i in range(100)))
    sharded_df = write_shards(docs, str(tmp_path / "shards"), 3000)
    assert_same_rows(sharded_df.drop("shard"), docs)
    target_shard = sharded_df.filter("doc_id = 42").first().shard
    for file in Path(tmp_path, "shards").glob("*/*.parquet"):
        if file.parent.name != f"shard={target_shard}":
            # Deliberately corrupt the other shards so that reading any of them fails.
            file.write_bytes(b"")
    assert_same_rows(
        find_document(sharded_df, 42).select("text"), [(generate_text(42, 20),)]
    )


def test_skewed_duplicates_fill_pages_across_partitions(one_row_very_often, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    sharded_df = assign_shards(one_row_very_often, 1000 * len("same text")).withColumn(
        "task", spark_partition_id()
    )
    rows_per_shard, rows_per_partition = map(
        Counter,
        zip(*collect_rows(sharded_df.filter("doc_id = 7").select("shard", "task"))),
    )
    full_pages, remainder = divmod(
        one_row_very_often.filter("doc_id = 7").count(), 1000
    )
    assert sorted(rows_per_shard.values()) == [remainder, *[1000] * full_pages]
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 2
