"""Synthetic test corpora and pure-Python reference implementations of the operators."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.sources.inputs import input_location
from tests.support import find_connected_components

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row rank cut spans key id digest place score verdict fingerprint component node found counts"
    " sections shard host path seed value paths layout turns part piece end"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words that are effectively unique to ``seed``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(num_words)
    )


# Synthetic cases: null and empty texts, special characters, a very long text, duplicates and a null ID.
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n "),
    (4, "?!…"),
    (5, "One"),
    (
        6,
        "Ünï İß ΣΑΣ e\u0301 \u0301x 岚澈都会。天气 🙂🙂 a\x00b \x00 ▁mark \\ <s> it's 12,5\u00a0x",
    ),
    (7, generate_text(0, 60_000)),
    (8, "the same row, twice."),
    (8, "the same row, twice."),
    (None, "a text that has no id at all"),
    (-(2**62), "x" * 3000),
]


def table(spark, schema: str, rows: Iterable[tuple]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def documents(spark, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, plus columns that collide with internal names."""
    return with_conflicting_columns(table(spark, "doc_id long, text string", rows))


def read_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(input_location(data_dir, name), columns=list(columns))
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[\u3040-\u9fff]|[^\W_\u3040-\u9fff]+", (text or "").lower())


def word_shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = words_of(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    }


def jaccard(left: set, right: set) -> float:
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def brute_force_component_ids(ids: list, features: list, is_similar) -> list:
    """Return the minimum ID in each row's connected component, comparing all pairs."""
    indices = range(len(ids))
    component_ids = {}
    adjacency = [
        [b for b in indices if is_similar(features[a], features[b])] for a in indices
    ]
    for component in find_connected_components(indices, adjacency.__getitem__):
        min_id = min(
            (ids[index] for index in component if ids[index] is not None), default=None
        )
        component_ids |= dict.fromkeys(component, min_id)
    return [component_ids[index] for index in indices]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
