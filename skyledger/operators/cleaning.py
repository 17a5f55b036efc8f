"""Range validation of typed or string observations, and reports on the rejected rows."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.decimals import rounded_mean
from skyledger.functions.parsing import parse_decimal
from skyledger.operators.relational import with_columns_evaluated_once, alias_columns
from skyledger.rules import HIGHLAND_RANGES, VALID_RANGES, Ranges
from skyledger.schemas import TEXT


def field_checks(df: DataFrame, ranges: Ranges = VALID_RANGES) -> dict[str, Column]:
    """Build a non-null range predicate per field. String fields must parse as plain numbers."""
    checks = {}
    for name, bounds in ranges.items():
        value = F.col(name)
        if df.schema[name].dataType == TEXT:
            checks[name] = F.coalesce(
                bounds.contains(parse_decimal(value)), F.lit(False)
            )
        else:
            checks[name] = value.isNotNull() & bounds.contains(value)
    return checks


def is_clean(df: DataFrame, ranges: Ranges = VALID_RANGES) -> Column:
    """Return a non-null predicate that is true for rows of ``df`` that pass every check."""
    return reduce(and_, field_checks(df, ranges).values(), F.lit(True))


def first_failed_field(df: DataFrame, ranges: Ranges = VALID_RANGES) -> Column:
    """Return the name of the first invalid field in ``ranges``, or null for a clean row."""
    failures = [
        F.when(~is_valid, name) for name, is_valid in field_checks(df, ranges).items()
    ]
    return F.coalesce(*failures, F.lit(None).cast(TEXT))


def clean_observations(raw: DataFrame, ranges: Ranges = VALID_RANGES) -> DataFrame:
    """Filter to the rows that pass every check, without modifying or deduplicating them."""
    return raw.filter(is_clean(raw, ranges))


def cleaning_report(raw: DataFrame, ranges: Ranges = VALID_RANGES) -> DataFrame:
    """Return a single row with the total, kept and removed row counts and failures per field."""
    failures = {
        f"bad_{name}": ~is_valid for name, is_valid in field_checks(raw, ranges).items()
    }
    all_valid = reduce(and_, (~F.col(name) for name in failures), F.lit(True))
    return with_columns_evaluated_once(raw, **failures).agg(
        F.count("*").alias("total_rows"),
        F.count_if(all_valid).alias("kept_rows"),
        F.count_if(~all_valid).alias("removed_rows"),
        *[F.count_if(name).alias(name) for name in failures],
    )


def rejection_reasons(raw: DataFrame, ranges: Ranges = VALID_RANGES) -> DataFrame:
    """Count missing, below-range and above-range values per city and validated field.

    ``kept_rows`` is the same on all rows of a city; zero means that cleaning drops all its rows.
    """

    def count_rejections(name: str) -> Column:
        value = F.col(name)
        is_missing = value.isNull() | F.isnan(value)
        is_out_of_range = ~is_missing & ~ranges[name].contains(value)
        is_too_low = value <= ranges[name].low
        return F.struct(
            F.lit(name).alias("field"),
            F.count("*").alias("row_count"),
            F.count_if(is_missing).alias("missing_rows"),
            F.count_if(is_out_of_range & is_too_low).alias("low_rows"),
            F.count_if(is_out_of_range & ~is_too_low).alias("high_rows"),
        )

    per_city = raw.groupBy("city").agg(
        F.array(*map(count_rejections, ranges)).alias("fields"),
        F.count_if(is_clean(raw, ranges)).alias("kept_rows"),
    )
    return per_city.select("city", F.inline("fields"), "kept_rows")


def compare_cleaning(
    raw: DataFrame,
    default_ranges: Ranges = VALID_RANGES,
    wide_ranges: Ranges = HIGHLAND_RANGES,
) -> DataFrame:
    """Compare row counts and mean temperatures of city-years where ``wide_ranges`` keeps more."""
    valid_temps = {
        rule_set: F.when(is_clean(raw, ranges), F.col("temp_avg"))
        for rule_set, ranges in {"default": default_ranges, "wide": wide_ranges}.items()
    }
    return (
        raw.select("city", "year", *alias_columns(valid_temps))
        .groupBy("city", "year")
        .agg(
            *[F.count(rule_set).alias(f"{rule_set}_rows") for rule_set in valid_temps],
            *[
                rounded_mean(rule_set).alias(f"{rule_set}_avg_temp")
                for rule_set in valid_temps
            ],
        )
        .filter(F.col("wide_rows") > F.col("default_rows"))
    )
