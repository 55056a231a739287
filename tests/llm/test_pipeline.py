import pytest

import corpus_pipeline
from stewardry.llm.corpus import read_documents, materialize_to_parquet
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.documents import EDGE_CASE_DOCUMENTS, Document, generate_text


def test_each_stage_is_applied_and_preserves_clean_documents(
    spark, corpus_folder, plain_ids
):
    benchmark_text = generate_text("item", 40)
    long_text = generate_text(2, 3000)
    docs = [
        Document(1, generate_text(1, 80)),
        Document(2, long_text),
        Document(3, f"{long_text} end"),
        Document(4, "1234 !!!"),
        Document(5, generate_text(5, 80, "el"), None),
        Document(6, f"{generate_text(6, 80)} {benchmark_text}"),
        # Synthetic email address.
        Document(7, f"{generate_text(7, 80, 'fi')} ann@mail.example.org", "fi"),
    ]
    data_dir = corpus_folder(docs, [(1, benchmark_text)])
    df = source_df = read_documents(spark, data_dir)
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, ([1, 2, 3, 6, 7], [1, 2, 6, 7], [1, 2, 7], [1, 2, 7])
    ):
        df = materialize_to_parquet(stage(spark, df, data_dir), name)
        assert (
            df.dtypes == source_df.dtypes
            and sorted(row.doc_id for row in collect_rows(df)) == expected_ids
        )

    expected_texts = {
        1: docs[0].text,
        2: long_text,
        7: f"{generate_text(7, 80, 'fi')} <EMAIL>",
    }
    masked_df = df.select("doc_id", "text", "n_chars", "original")
    assert_same_rows(
        masked_df,
        [(i, text, len(text), "original") for i, text in expected_texts.items()],
    )
    token_counts_df = (
        corpus_pipeline.run(spark, data_dir).groupBy("doc_id").sum("length")
    )
    encode = plain_ids("word_bpe_49k.json")
    assert_same_rows(
        token_counts_df,
        [(i, len(encode(text)) + 1) for i, text in expected_texts.items()],
    )


@pytest.mark.parametrize("docs", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_pipeline_handles_edge_case_and_empty_corpora(spark, corpus_folder, docs):
    pieces = corpus_pipeline.run(spark, corpus_folder(docs))
    doc_ids = [row.doc_id for row in collect_rows(pieces.filter("start = 0"))]
    assert doc_ids.count(2) == doc_ids.count(6) == doc_ids.count(11) == bool(
        docs
    ) and not {5, 12} & set(doc_ids)
