"""Predicates that prune the scan of a large table to the part relevant to a small input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def month_range_predicate(rows: DataFrame) -> Column:
    """Build a predicate that is true when ``date`` falls in a month present in ``rows``.

    Consecutive months are merged into date ranges, which Parquet scans push down. Only those
    ranges are collected to the driver, at most one per distinct month.
    """
    months = rows.select(F.trunc("date", "month").alias("first")).dropna().distinct()
    month_index = F.year("first") * 12 + F.month("first")
    runs = months.withColumn(
        "run", month_index - F.row_number().over(Window.orderBy("first"))
    )
    range_bounds = F.unix_date(F.min("first")), F.unix_date(F.last_day(F.max("first")))
    predicate = F.lit(False)
    for _, *epoch_days in runs.groupBy("run").agg(*range_bounds).collect():
        predicate |= F.col("date").between(
            *[F.date_from_unix_date(F.lit(day)) for day in epoch_days]
        )
    return predicate
