"""Validation ranges for readings and thresholds for extreme weather days."""

from __future__ import annotations

import math
import sys
from collections.abc import Mapping
from dataclasses import dataclass
from types import MappingProxyType

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Bounds:
    """An inclusive range of finite values. Omitting a bound leaves that side unbounded."""

    low: float = -math.inf
    high: float = math.inf

    def __post_init__(self) -> None:
        if not self.low <= self.high:
            raise ValueError(f"the range {self.low}..{self.high} holds no value")

    def contains(self, value: Column) -> Column:
        """Return a range predicate that is null for null and false for NaN and infinities.

        Spark orders NaN above every number, so a finite upper bound rejects it with a plain
        comparison that can be pushed down to Parquet scans.
        """
        max_float = sys.float_info.max
        return value.between(
            float(max(self.low, -max_float)), float(min(self.high, max_float))
        )


Ranges = Mapping[str, Bounds]

# Valid range per validated field, in degrees Celsius, percent, millimetres and hectopascals.
VALID_RANGES: Ranges = MappingProxyType(
    {
        "temp_avg": Bounds(-50, 55),
        "humidity": Bounds(0, 100),
        "precipitation": Bounds(0),
        "pressure": Bounds(900, 1100),
    }
)

# Surface pressure falls below 900 hPa at about 1,000 m, so the default rejects highland cities.
HIGHLAND_RANGES: Ranges = MappingProxyType(
    {**VALID_RANGES, "pressure": Bounds(500, 1100)}
)

WET_DAY_MM = 1.0
COMPLETE_YEAR_DAYS = 300


@dataclass(frozen=True)
class ExtremeThresholds:
    """Exclusive thresholds for classifying a day as extreme. Each is checked independently."""

    heat: float = 35.0
    cold: float = -10.0
    heavy_rain: float = 50.0

    def flags(self) -> dict[str, Column]:
        """Return a predicate on observation rows for each type of extreme day."""
        return {
            "heat": F.col("temp_max") > self.heat,
            "cold": F.col("temp_min") < self.cold,
            "heavy_rain": F.col("precipitation") > self.heavy_rain,
        }


DEFAULT_EXTREME_THRESHOLDS = ExtremeThresholds()
