"""Code lookups and unit conversions for weather service data."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.decimals import rounded

# Labels for the WMO weather interpretation codes.
WEATHER_LABELS = {
    0: "晴",
    1: "晴",
    2: "多云",
    3: "阴",
    45: "雾",
    48: "雾凇",
    51: "小雨",
    53: "中雨",
    55: "大雨",
    56: "冻雨",
    57: "冻雨",
    61: "小雨",
    63: "中雨",
    65: "大雨",
    66: "冻雨",
    67: "冻雨",
    71: "小雪",
    73: "中雪",
    75: "大雪",
    77: "冰粒",
    80: "阵雨",
    81: "中阵雨",
    82: "大阵雨",
    85: "阵雪",
    86: "大阵雪",
    95: "雷阵雨",
    96: "雷阵雨冰雹",
    99: "强雷阵雨冰雹",
}
UNKNOWN_WEATHER = "未知"

# The eight compass points, clockwise from north.
COMPASS_POINTS = ("北", "东北", "东", "东南", "南", "西南", "西", "西北")

KMH_PER_METRE_PER_SECOND = Decimal("3.6")


def weather_label(code: Column) -> Column:
    """Map a WMO code to its label, defaulting to ``UNKNOWN_WEATHER`` for null or unmapped codes."""
    labels = F.map_from_arrays(
        F.lit(list(WEATHER_LABELS)), F.lit(list(WEATHER_LABELS.values()))
    )
    return F.coalesce(F.try_element_at(labels, code), F.lit(UNKNOWN_WEATHER))


def metres_per_second(kmh: Column) -> Column:
    """Convert a wind speed from km/h to m/s, rounded to one decimal place."""
    return rounded(kmh, KMH_PER_METRE_PER_SECOND)


def synthetic_wind_direction(city: Column, date: Column) -> Column:
    """Generate a placeholder wind direction, since the service does not report one.

    The value is not a measurement. It is a deterministic, uniform hash of the date and city.
    """
    digest = F.md5(F.concat(date.cast("string"), city))
    direction_index = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % len(
        COMPASS_POINTS
    )
    return F.get(F.lit(list(COMPASS_POINTS)), direction_index.cast("int"))
