"""Bloom filtering for selective joins, to avoid shuffling a large table's unmatched rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Caps the broadcast size. With twenty million keys, the false positive rate is a few percent.
_WORDS = 1 << 21
_BITS_PER_KEY = 4


def _bloom_word_and_mask(key: Sequence[Column]) -> tuple[Column, Column]:
    key_hash = F.xxhash64(*key)
    one = F.lit(1).cast("long")
    bit_positions = [
        F.shiftright(key_hash, 58 - 6 * n).bitwiseAND(63) for n in range(_BITS_PER_KEY)
    ]
    bits = [
        F.call_function("shiftleft", one, position.cast("int"))
        for position in bit_positions
    ]
    return key_hash.bitwiseAND(_WORDS - 1), reduce(
        lambda acc, bit: acc.bitwiseOR(bit), bits
    )


def split_by_bloom_filter(
    rows: DataFrame,
    keys: DataFrame,
    key_exprs: Sequence[Column] | None = None,
    also: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into candidates that may match ``keys`` and rows that definitely do not.

    Only the candidates need an exact join. The Bloom filter has a bounded size, so more keys mean
    more false positives, but never false negatives. Matching is null-safe. ``key_exprs`` defaults
    to the columns of ``rows`` with the same names as those of ``keys``. Rows for which ``also`` is
    true are candidates regardless of their key. Each output scans ``rows`` separately.
    """
    word_index, mask = _bloom_word_and_mask([F.col(name) for name in keys.columns])
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    expr_field_pairs = zip(key_exprs or map(F.col, keys.columns), keys.schema)
    word_index, mask = _bloom_word_and_mask(
        [expr.try_cast(field.dataType) for expr, field in expr_field_pairs]
    )
    joined = rows.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    may_match = F.zeroifnull("_bits").bitwiseAND(mask) == mask
    if also is not None:
        may_match |= also.eqNullSafe(True)
    candidates = joined.filter(may_match)
    unmatched = joined.filter(~may_match)
    return candidates.select(*rows.columns), unmatched.select(*rows.columns)
