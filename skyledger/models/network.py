"""Network-wide monthly temperature index and principal components of temperature anomalies.

Both analyses aggregate all cities in one pass into a matrix whose size depends only on the number
of months observed, then run the remaining computation on that matrix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.daily import city_months
from skyledger.schemas import DOUBLE, INT, LONG, build_schema
from skyledger.sources.formats import empty_dataframe

INDEX_SCHEMA = build_schema(year=INT, month=INT, city_count=LONG, temp_index=DOUBLE)
PATTERNS_SCHEMA = build_schema(
    component=INT, year=INT, month=INT, loading=DOUBLE, explained_share=DOUBLE
)

MIN_EXPLAINED_SHARE = 1e-6
_ROUNDING_TOLERANCE = 1e-10


def with_anomaly(
    monthly_df: DataFrame, series_keys: list[str], value_column: str
) -> DataFrame:
    """Add ``anomaly``: the monthly value minus its series' mean for that calendar month."""
    month_window = Window.partitionBy(*series_keys, "month")
    return monthly_df.withColumn(
        "anomaly", F.col(value_column) - F.avg(value_column).over(month_window)
    )


def network_temp_index(observations: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute a monthly temperature index that is not biased by stations opening and closing.

    The method alternates between fitting each city's baseline to the index and the index to the
    baselines. Both steps are means, so together they form one linear map: the next index is the
    mean anomaly plus a weighted average of the current index over years with cities in common.
    Iterating that small map gives the same result as rescanning all cities on each iteration.
    """

    def fit_index(key: tuple, overlaps: pd.DataFrame) -> pd.DataFrame:
        years = overlaps[overlaps["year"] == overlaps["other_year"]].sort_values("year")
        weights = overlaps.pivot(
            index="year", columns="other_year", values="weight"
        ).fillna(0.0)
        transition_matrix = weights.to_numpy() / years[["city_count"]].to_numpy()
        index = np.zeros(len(years))
        for _ in range(iterations):
            index = years["anomaly"].to_numpy() + transition_matrix @ index
        return years.assign(month=key[0], temp_index=index)[INDEX_SCHEMA.names]

    return (
        with_anomaly(city_months(observations), ["city"], "temp")
        .withColumn(
            "years", F.collect_list("year").over(Window.partitionBy("city", "month"))
        )
        .withColumn("other_year", F.explode("years"))
        .groupBy("month", "year", "other_year")
        .agg(
            F.sum(1 / F.size("years")).alias("weight"),
            F.count("*").alias("city_count"),
            F.avg("anomaly").alias("anomaly"),
        )
        .groupBy("month")
        .applyInPandas(fit_index, INDEX_SCHEMA)
    )


def _partial_gram_matrices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the lower triangle of the month-by-month Gram matrix for each batch of cities."""
    for batch in batches:
        series = batch.column("series")
        entries = series.flatten()
        periods, columns = np.unique(entries.field("period"), return_inverse=True)
        matrix = np.zeros((len(series), len(periods)))
        matrix[series.value_parent_indices().to_numpy(), columns] = entries.field(
            "anomaly"
        )
        row, column = np.tril_indices(len(periods))
        products = (matrix.T @ matrix)[row, column]
        yield pa.record_batch(
            {"row": periods[row], "column": periods[column], "product": products}
        )


def _principal_components(
    gram_entries: pd.DataFrame, count: int
) -> Iterator[pd.DataFrame]:
    matrix = gram_entries.pivot(index="row", columns="column", values="product").fillna(
        0.0
    )
    trace = np.trace(matrix)
    if trace <= _ROUNDING_TOLERANCE**2:
        return
    eigenvalues, eigenvectors = np.linalg.eigh(matrix, UPLO="L")
    year, month = np.divmod(matrix.index.to_numpy(), 12)
    for component, eigenvalue, vector in zip(
        range(1, count + 1), eigenvalues[::-1], eigenvectors.T[::-1]
    ):
        if eigenvalue / trace >= MIN_EXPLAINED_SHARE:
            largest_index = np.argmax(
                np.abs(vector) >= np.abs(vector).max() - _ROUNDING_TOLERANCE
            )
            loading = vector * np.sign(vector[largest_index]) + 0.0
            values = (component, year, month + 1, loading, eigenvalue / trace)
            yield pd.DataFrame(dict(zip(PATTERNS_SCHEMA.names, values)))


def anomaly_patterns(observations: DataFrame, count: int = 3) -> DataFrame:
    """Return the leading right singular vectors of the city-by-month temperature anomaly matrix.

    Missing months are treated as zero anomalies. Each vector's sign is chosen so that its
    largest-magnitude entry is positive, with ties broken by the earliest month.
    """
    spark = observations.sparkSession
    period = (F.col("year") * 12 + F.col("month") - 1).alias("period")
    gram_entries = (
        with_anomaly(city_months(observations).repartition("city"), ["city"], "temp")
        .groupBy("city")
        .agg(F.collect_list(F.struct(period, "anomaly")).alias("series"))
        .select("series")
        .mapInArrow(
            _partial_gram_matrices, build_schema(row=INT, column=INT, product=DOUBLE)
        )
        .groupBy("row", "column")
        .agg(F.sum("product").alias("product"))
    )
    patterns = list(_principal_components(gram_entries.toArrow().to_pandas(), count))
    if not patterns:
        return empty_dataframe(spark, PATTERNS_SCHEMA)
    return spark.createDataFrame(
        pa.table(pd.concat(patterns, ignore_index=True)), PATTERNS_SCHEMA
    )
