"""Exact decimal arithmetic on double columns.

Floating-point sums depend on partition order, and a one-bit error can change how a tie rounds.
Measures are therefore summed as whole tenths. These are stored as doubles, which add exactly up to
2**53, use Spark's fast hash aggregation, and cannot overflow on an invalid reading.
All rounding is half-even to one decimal place.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_BILLIONTHS_PER_TENTH = 1e8


def tenths(value: Column) -> Column:
    """Convert a value to the nearest whole number of tenths."""
    return F.rint(value * 10)


def from_tenths(num_tenths: Column) -> Column:
    """Convert tenths back to the original scale. Adding zero normalises -0.0 to 0.0."""
    return num_tenths / 10 + 0.0


def _remainder_billionths(value: Column) -> Column:
    """Return the residual of ``tenths`` in billionths; zero for values with at most one decimal."""
    return F.rint((value - tenths(value) / 10) * 1e9)


def exact_sum(name: str) -> Column:
    """Compute the order-independent decimal sum of a column with up to nine decimal places."""
    value = F.col(name)
    return from_tenths(
        F.sum(tenths(value))
        + F.sum(_remainder_billionths(value)) / _BILLIONTHS_PER_TENTH
    )


def exact_mean(name: str) -> Column:
    """Return a group's unrounded, order-independent mean, or null if it has no values."""
    return F.try_divide(exact_sum(name), F.count(name))


def rounded_mean(name: str) -> Column:
    """Return a group's exact mean rounded to one decimal place, or null if it has no values."""
    return rounded_ratio(exact_sum(name), F.count(name))


def rounded_ratio(total: Column, count: Column) -> Column:
    """Divide an exact total by a count and round the result. Return null if the count is zero."""
    total_tenths = tenths(total) + _remainder_billionths(total) / _BILLIONTHS_PER_TENTH
    return from_tenths(F.rint(F.try_divide(total_tenths, count)))


def rounded(value: Column, divisor: Decimal = Decimal(1)) -> Column:
    """Round ``value / divisor`` with decimal semantics, so 0.25 becomes 0.2 and 0.35 becomes 0.4.

    The slower decimal arithmetic is only used for quotients close to a tie.
    """
    scaled = value * float(10 / divisor)
    nearest = F.rint(scaled)
    is_near_tie = F.abs(scaled - nearest).between(0.4999, 0.5)
    decimal_result = F.bround(value.try_cast("decimal(27, 17)") / F.lit(divisor), 1)
    return F.coalesce(
        F.when(is_near_tie, decimal_result.cast("double")), from_tenths(nearest)
    )


def difference(left: Column, right: Column) -> Column:
    """Compute ``left - right`` exactly for values with one decimal place."""
    return from_tenths(tenths(left) - tenths(right))
