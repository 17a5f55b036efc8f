"""Date and calendar column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

# Labels and inclusive month ranges for spring, summer and autumn. All other months are winter.
SEASONS = {"春": (3, 5), "夏": (6, 8), "秋": (9, 11)}
WINTER = "冬"

MONTHS = range(1, 13)
DAYS_PER_YEAR = 365.25
YEARS_PER_DECADE = 10

_WORDS_PER_YEAR = 6


def season(month: Column) -> Column:
    """Return the season label. Winter is January, February and December of the same year."""
    labels = [
        F.when(month.between(*month_range), label)
        for label, month_range in SEASONS.items()
    ]
    return F.coalesce(*labels, F.lit(WINTER))


def month_label(year: Column, month: Column) -> Column:
    """Format a year and month as yyyy-MM, e.g. '2023-07'."""
    return F.format_string("%d-%02d", year, month)


def year_angle(date: Column) -> Column:
    """Convert the day of the year to an angle in radians, for annual harmonics."""
    return F.dayofyear(date) * 2 * F.pi() / DAYS_PER_YEAR


def count_days(date: Column) -> Column:
    """Count the distinct dates in a group. All dates must fall within the same year.

    Uses a 366-bit bitmap, so each group is shuffled as six longs. ``count_distinct`` would
    shuffle one row per date.
    """
    day = F.dayofyear(date)
    word_index = F.shiftright(day, 6)
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), day % 64)
    return sum(
        F.bit_count(F.bit_or(F.when(word_index == index, bit_mask).otherwise(0)))
        for index in range(_WORDS_PER_YEAR)
    )


def consecutive_run_id(partition_cols: Sequence[str]) -> Column:
    """Return a gaps-and-islands ID for consecutive dates. Requires one row per key and date."""
    window = Window.partitionBy(*partition_cols).orderBy("date")
    return F.unix_date("date") - F.row_number().over(window)
