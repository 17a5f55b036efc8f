"""Tests for the corpus query CLI."""

from __future__ import annotations

import pyarrow.parquet as pq

from skyledger.llm.__main__ import main
from tests.llm.support import read_rows
from tests.support import assert_rows_equal


def test_query_writes_one_row_per_document(spark, small_dir, tmp_path):
    main(
        [
            "sentence_token_counts",
            "--data",
            small_dir,
            "--output",
            str(tmp_path / "counts"),
        ]
    )
    output_table = pq.read_table(tmp_path / "counts", columns=["doc_id"])
    assert_rows_equal(output_table, read_rows(small_dir, "documents", "doc_id"))
