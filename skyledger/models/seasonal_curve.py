"""Annual temperature harmonic for each city, fitted by least squares in a single aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import MONTHS, year_angle


def seasonal_curve_fit(observations: DataFrame) -> DataFrame:
    """Fit ``a + b cos + c sin`` over the day of year and return its level, amplitude and RMSE.

    Only cities with clean rows in all twelve months are fitted. The normal equations are solved
    from centred moments, which Spark merges without loss of precision.
    """
    angle = year_angle(F.col("date"))
    month_bit = F.call_function("shiftleft", F.lit(1), F.col("month"))
    covariance_pairs = ("cc", "cs", "ss", "ct", "st", "tt")
    moments = (
        observations.withColumns(
            {"c": F.cos(angle), "s": F.sin(angle), "t": F.col("temp_avg")}
        )
        .groupBy("city")
        .agg(
            F.count("*").alias("row_count"),
            F.bit_count(F.bit_or(month_bit)).alias("months"),
            *[F.avg(name).alias(name) for name in "cst"],
            *[F.covar_pop(*pair).alias(pair) for pair in covariance_pairs],
        )
        .filter(F.col("months") == len(MONTHS))
    )
    cc, cs, ss, ct, st, tt = map(F.col, covariance_pairs)
    determinant = cc * ss - cs * cs
    b = (ct * ss - st * cs) / determinant
    c = (st * cc - ct * cs) / determinant
    return moments.select(
        "city",
        "row_count",
        (F.col("t") - b * F.col("c") - c * F.col("s")).alias("mean_level"),
        F.hypot(b, c).alias("amplitude"),
        F.sqrt(F.greatest(tt - b * ct - c * st, F.lit(0.0))).alias("rmse"),
    )
