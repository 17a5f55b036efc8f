"""Strict string parsers that return null for invalid input.

Spark's casts alone are too permissive: they accept '2.5F', 'NaN', '2024' and '2024-1-5T10'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_CHARACTERS = r"\A\s*+[0-9+\-.eE]++\s*+\z"
_INTEGER_PATTERN = r"\A\s*+[+-]?[0-9]++\s*+\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Match zero or more complete CSV fields followed by an unterminated quoted field.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_QUOTED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_FIELD_PATTERN}\z'
)


def parse_decimal(text: Column) -> Column:
    """Parse a double from ASCII digits with optional sign, decimal point, exponent and padding.

    Values that overflow become infinity.
    """
    return F.when(text.rlike(_DECIMAL_CHARACTERS), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse an int from ASCII digits with optional sign and padding. Return null on overflow."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def has_unclosed_quote(line: Column) -> Column:
    """Check whether a CSV line has an unclosed quote, which Spark would silently accept."""
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)
