"""Tests for the corpus pipeline on sample data, with synthetic cases added for each stage."""

from __future__ import annotations

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from skyledger.llm.inputs import SCHEMAS, read_table, tokenizer_file
from skyledger.llm.queries import PIECE_MODEL
from skyledger.sources.inputs import input_location
from skyledger.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    generate_text,
    read_rows,
    table,
    with_conflicting_columns,
)
from tests.support import collect_tuples


def test_each_stage_handles_its_target_cases_and_preserves_clean_documents(
    spark, sample_dir
):
    passage = " ".join(f"{generate_text(n, 12)}." for n in range(1, 6))
    benchmark_text = read_rows(sample_dir, "benchmark", "text")[0][0]
    synthetic_docs = {
        9001: f"{generate_text(11, 40)} you stupid idiot, {generate_text(12, 40)} worthless moron",
        9002: generate_text(13, 300),
        9003: generate_text(13, 300).upper(),
        9004: f"{generate_text(14, 80)}. {passage}",
        9005: f"{generate_text(15, 80)}. {passage}",
        9006: f"{generate_text(16, 200)} {' '.join(benchmark_text.replace('.', '').split())} {generate_text(17, 200)}",
        9007: passage,
    }
    edge_cases = [
        (doc_id and doc_id + 8000, text) for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    rows = [
        (n, text, None, None, text and len(text) or 0)
        for n, text in [*synthetic_docs.items(), *edge_cases]
    ]
    docs_df = read_table(spark, sample_dir, "documents").union(
        table(spark, SCHEMAS["documents"], rows)
    )
    docs_df = materialize(with_conflicting_columns(docs_df))

    expected_dtypes = docs_df.dtypes
    dropped_ids_by_stage = []
    *filters, (_, encode) = corpus_pipeline.STAGES
    for _, stage in filters:
        docs_df = materialize(stage(spark, docs_df, sample_dir))
        assert docs_df.dtypes == expected_dtypes
        texts = dict(collect_tuples(docs_df.select("doc_id", "text")))
        dropped_ids_by_stage.append(
            sorted(
                synthetic_docs.keys()
                - texts.keys()
                - set(sum(dropped_ids_by_stage, []))
            )
        )
    assert dropped_ids_by_stage == [[9001], [9003], [9007], [9006]]
    assert (texts[9002], texts[9004]) == (synthetic_docs[9002], synthetic_docs[9004])
    assert texts[9005] == f"{generate_text(15, 80)}."
    assert docs_df.filter("n_chars != length(text)").isEmpty()

    model = SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))
    decoded = {
        row[0]: model.decode(row[1])
        for row in collect_tuples(encode(spark, docs_df, sample_dir))
    }
    assert decoded == {doc_id: text or "" for doc_id, text in texts.items()}


def test_pipeline_handles_empty_tables(spark, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        table(spark, SCHEMAS[name], []).write.parquet(
            input_location(str(tmp_path), name)
        )
    assert not collect_tuples(corpus_pipeline.run(spark, str(tmp_path)))
