"""Hash-based pseudorandom values that are deterministic per row and stable across task retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exponential_draw(*cols: Column | str) -> Column:
    """Sample from an exponential distribution with mean 1, seeded by the hash of ``cols``."""
    uniform = (F.shiftrightunsigned(F.xxhash64(*cols), 12) + 0.5) / float(2**52)
    return -F.log(uniform)
