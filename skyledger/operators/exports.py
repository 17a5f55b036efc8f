"""Operators that combine several results into one table for export."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import month_label
from skyledger.operators.relational import with_row_number
from skyledger.results import RESULT_KEY_SCHEMA
from skyledger.schemas import DOUBLE, LONG


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _key_columns(result: DataFrame) -> list[str]:
    return [key for key in RESULT_KEY_SCHEMA.names if key in result.columns]


def sort_by_keys(result: DataFrame) -> DataFrame:
    """Sort a result by its keys. Strings sort by code point, so season order is 冬, 夏, 春, 秋."""
    return result.orderBy(*_key_columns(result))


def result_bundle(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union the city list, the year list and all results into a table with one row per record.

    ``doc`` is the record as JSON and ``seq`` is its row number within its dataset, in key order.
    Key columns are null for datasets that do not use them.
    """
    yearly = results["city_avg_temp"]
    dimensions = {
        "cities": yearly.select("city").distinct(),
        "years": yearly.select("year").distinct(),
    }
    records = _union_by_name(
        df.select(
            F.lit(name).alias("dataset"),
            *_key_columns(df),
            F.to_json(F.struct("*")).alias("doc"),
        )
        for name, df in {**dimensions, **results}.items()
    )
    numbered = with_row_number(records, ["dataset"], RESULT_KEY_SCHEMA.names, "seq")
    return numbered.select("dataset", "seq", *RESULT_KEY_SCHEMA.names, "doc")


def _period_label(df: DataFrame) -> Column:
    if "month" in df.columns:
        return month_label(F.col("year"), F.col("month"))
    period_keys = [key for key in ("year", "season") if key in df.columns]
    return F.concat_ws("-", *period_keys) if period_keys else F.lit("all")


def _unpivot_measures(dataset: str, df: DataFrame) -> Iterable[DataFrame]:
    def build_measure(measure: str) -> Column:
        date = (
            F.col(f"{measure}_date") if f"{measure}_date" in df.columns else F.lit(None)
        )
        return F.struct(
            F.lit(measure).alias("measure"),
            F.col(measure).cast("double").alias("amount"),
            date.cast("date").alias("on_date"),
        )

    measures = [
        build_measure(field.name)
        for field in df.schema
        if field.dataType in (DOUBLE, LONG)
    ]
    if measures:
        id_columns = [
            F.lit(dataset).alias("dataset"),
            "city",
            _period_label(df).alias("period"),
        ]
        yield df.select(*id_columns, F.inline(F.array(*measures)))
    if "trend" in df.columns:
        yield from _unpivot_measures(dataset, df.select("city", F.inline("trend")))


def unpivot_results(results: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the results to long format: dataset, city, period, measure and amount.

    ``period`` is formatted as '2023', '2023-07' or '2023-夏', or is 'all' for city-level values.
    ``on_date`` is set for record temperatures.
    """
    return _union_by_name(
        long_df
        for name, df in results.items()
        for long_df in _unpivot_measures(name, df)
    )


def checksum_value(df: DataFrame) -> Column:
    """Return the value to sum for a checksum: the first double column, or else total heat days."""
    for field in df.schema:
        if field.dataType == DOUBLE:
            return F.col(field.name)
    return F.aggregate(
        "trend.extreme_heat_days", F.lit(0.0), lambda acc, days: acc + days
    )
