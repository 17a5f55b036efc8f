"""Registry of the ten results, with the compute function, schema and key columns of each."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StructType

from skyledger.operators import summaries, trends
from skyledger.schemas import DATE, DOUBLE, INT, LONG, TEXT, build_schema

# Every column that can be part of a result's key, in sort order.
RESULT_KEY_SCHEMA = build_schema(city=TEXT, year=INT, month=INT, season=TEXT)


@dataclass(frozen=True)
class Result:
    """Specification of a dataset written by the analysis job."""

    name: str
    compute: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]
    schema: StructType

    @property
    def is_trend(self) -> bool:
        """Whether this is a trend, which is nested and so saved as JSON but not as a keyed table."""
        return "trend" in self.schema.names


def _build_result_spec(
    compute: Callable[[DataFrame], DataFrame], *keys: str, **value_types: DataType
) -> Result:
    key_schema = StructType([RESULT_KEY_SCHEMA[key] for key in keys])
    return Result(
        compute.__name__, compute, keys, build_schema(key_schema, **value_types)
    )


def _yearly_array_type(**value_types: DataType) -> ArrayType:
    return ArrayType(build_schema(year=INT, **value_types))


_CATALOGUE = (
    _build_result_spec(summaries.city_avg_temp, "city", "year", avg_temp=DOUBLE),
    _build_result_spec(
        summaries.city_temp_extremes,
        "city",
        max_temp=DOUBLE,
        max_temp_date=DATE,
        min_temp=DOUBLE,
        min_temp_date=DATE,
    ),
    _build_result_spec(
        summaries.monthly_precipitation, "city", "year", "month", precipitation=DOUBLE
    ),
    _build_result_spec(
        summaries.seasonal_comparison,
        "city",
        "year",
        "season",
        avg_temp=DOUBLE,
        total_precipitation=DOUBLE,
    ),
    _build_result_spec(
        summaries.extreme_weather,
        "city",
        avg_extreme_heat_days=DOUBLE,
        avg_extreme_cold_days=DOUBLE,
        avg_heavy_rain_days=DOUBLE,
    ),
    _build_result_spec(summaries.city_humidity, "city", "year", avg_humidity=DOUBLE),
    _build_result_spec(
        summaries.wind_stats,
        "city",
        avg_wind_speed=DOUBLE,
        max_wind_speed=DOUBLE,
        min_wind_speed=DOUBLE,
    ),
    _build_result_spec(
        trends.temp_trend,
        "city",
        trend=_yearly_array_type(avg_temp=DOUBLE, temp_change=DOUBLE),
        total_change=DOUBLE,
        start_temp=DOUBLE,
        end_temp=DOUBLE,
    ),
    _build_result_spec(
        trends.precipitation_trend,
        "city",
        trend=_yearly_array_type(total_precipitation=DOUBLE, precip_change=DOUBLE),
        total_change=DOUBLE,
        start_precip=DOUBLE,
        end_precip=DOUBLE,
    ),
    _build_result_spec(
        trends.annual_extreme_trend,
        "city",
        trend=_yearly_array_type(
            extreme_heat_days=LONG, extreme_cold_days=LONG, heavy_rain_days=LONG
        ),
    ),
)

RESULT_SPECS = {spec.name: spec for spec in _CATALOGUE}
STORED_RESULT_NAMES = tuple(spec.name for spec in _CATALOGUE if not spec.is_trend)
