"""Tests for Arrow batch size limits in text UDFs."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from skyledger.llm.batches import (
    BATCH_BYTES,
    BATCH_SETTING,
    limit_arrow_batch_size,
    make_text_udf,
)
from skyledger.session import session_settings
from tests.support import collect_tuples


def test_limits_arrow_batch_size_by_bytes(spark):
    def count_batch_rows(texts: pa.Array) -> pa.Array:
        return pa.repeat(len(texts), len(texts))

    df = spark.range(100, numPartitions=1)
    text = F.rpad(F.col("id").cast("string"), BATCH_BYTES // 10, "x")
    batch_sizes = collect_tuples(
        df.select(make_text_udf(count_batch_rows, "long", slice_bytes=1 << 30)(text))
    )
    assert len(batch_sizes) == 100 and max(batch_sizes) <= (11,)


def test_preserves_user_configured_batch_limit(spark):
    with session_settings(spark, {BATCH_SETTING: "1234567"}):
        limit_arrow_batch_size(spark)
        assert spark.conf.get(BATCH_SETTING) == "1234567"
