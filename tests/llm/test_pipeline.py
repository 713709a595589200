"""End-to-end tests for the pipeline from raw corpus to packed sequences."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sparkmart.llm.queries import read_documents
from sparkmart.sources.scratch import materialize
from tests.llm.corpus import LONG_TEXT, make_documents_df


def test_each_stage_drops_its_injected_document_and_keeps_clean_ones(
    spark, small_dir, corpus
):
    base_text = max(
        (row["text"] for row in corpus.values()),
        key=lambda text: len(set(text.split())),
    )
    injected = {
        10_001: "12 + 34 = 46",
        10_002: base_text.replace(" ", "  "),
        10_003: base_text + " end",
    }
    docs_df = read_documents(spark, small_dir).unionByName(
        make_documents_df(spark, injected.items()), True
    )
    input_dtypes = docs_df.dtypes
    remaining_ids = corpus.keys() | injected.keys()
    for (_, stage), injected_id, max_drop_rate in zip(
        corpus_pipeline.STAGES, injected, (0.02, 0.1, 0.1)
    ):
        docs_df = materialize(stage(spark, docs_df, small_dir))
        output_ids = [row.doc_id for row in docs_df.select("doc_id").collect()]
        dropped_ids = remaining_ids - set(output_ids)
        assert docs_df.dtypes == input_dtypes and len(output_ids) + len(
            dropped_ids
        ) == len(remaining_ids)
        assert dropped_ids & injected.keys() == {injected_id} and len(
            dropped_ids
        ) < max_drop_rate * len(remaining_ids)
        remaining_ids -= dropped_ids
    pieces_df = corpus_pipeline.pack_sequences(spark, docs_df, small_dir)
    assert {row.doc_id for row in pieces_df.select("doc_id").collect()} == remaining_ids


@pytest.mark.parametrize("rows", [100, 0])
def test_pipeline_handles_edge_case_and_empty_corpora(spark, odd, tmp_path, rows):
    labelled_df = odd.withColumn(
        "lang", F.when(F.col("text") != LONG_TEXT, "en")
    ).limit(rows)
    labelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    first_pieces_df = (
        corpus_pipeline.run(spark, str(tmp_path)).filter("start = 0").orderBy("doc_id")
    )
    assert [row.doc_id for row in first_pieces_df.collect()] == [
        None,
        4,
        5,
        7,
        7,
        2**63 - 1,
    ][:rows]
