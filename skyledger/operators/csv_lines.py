"""Parsing of published CSV lines, one record per line, with a reason for each malformed line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.parsing import (
    has_unclosed_quote,
    parse_date,
    parse_decimal,
    parse_integer,
)
from skyledger.operators.relational import with_columns_evaluated_once
from skyledger.rules import Bounds
from skyledger.schemas import (
    DATE,
    DOUBLE,
    INT,
    OBSERVATION_COLUMNS,
    OBSERVATIONS_SCHEMA,
)

HEADER = ",".join(OBSERVATION_COLUMNS)

_PARSERS = {DATE: parse_date, INT: parse_integer, DOUBLE: parse_decimal}
_OPTIONAL_FIELDS = ("wind_direction", "weather")
_TEXT_SCHEMA = ", ".join(f"`{name}` STRING" for name in OBSERVATION_COLUMNS)
_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "maxColumns": "1000000",
}
_DATE_FIELDS = ("date", "year", "month")
# Spark's string representations of non-finite doubles.
_NOT_FINITE = ("Infinity", "-Infinity", "NaN")


def _parse_field(name: str) -> Column:
    text = F.col(f"_fields.{name}")
    parser = _PARSERS.get(OBSERVATIONS_SCHEMA[name].dataType)
    return parser(text) if parser else text


def _parse_error() -> Column:
    error = F.when(has_unclosed_quote(F.col("line")), "unclosed_quote")
    for field in OBSERVATIONS_SCHEMA:
        if field.name not in _OPTIONAL_FIELDS:
            value = F.col(field.name)
            is_finite = (
                Bounds().contains(value) if field.dataType == DOUBLE else F.lit(True)
            )
            error = error.when(value.isNull() | ~is_finite, f"bad_{field.name}")
    return error


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line``, adding the observation columns and ``problem`` (null for a valid line).

    Empty lines and headers are skipped wherever they appear, and extra fields are ignored.
    Only the format of the values is validated, not their ranges.
    """
    records = lines.filter(~F.col("line").isin("", HEADER))
    tokenized = with_columns_evaluated_once(
        records, _fields=F.from_csv("line", _TEXT_SCHEMA, _CSV_OPTIONS)
    )
    parsed = with_columns_evaluated_once(
        tokenized, **{name: _parse_field(name) for name in OBSERVATION_COLUMNS}
    )
    return parsed.drop("_fields").withColumn("problem", _parse_error())


def cast_csv_fields(df: DataFrame) -> DataFrame:
    """Cast the 15 string fields of a CSV table, adding ``problem`` and a malformed row's ``line``.

    Unlike a published line, a table row may have null measures. It is malformed if its date, year
    or month is missing, or if a field cannot be parsed as its schema type.
    """

    def cast_field(name: str) -> Column:
        text = F.col(f"_fields.{name}")
        if OBSERVATIONS_SCHEMA[name].dataType != DOUBLE:
            return _parse_field(name)
        return F.coalesce(
            _parse_field(name), F.when(text.isin(*_NOT_FINITE), text.cast("double"))
        )

    def get_field_error(name: str) -> Column:
        expects_value = (
            F.lit(name in _DATE_FIELDS) | F.col(f"_fields.{name}").isNotNull()
        )
        return F.when(expects_value & F.col(name).isNull(), f"bad_{name}")

    records = df.select(F.struct(*OBSERVATION_COLUMNS).alias("_fields"))
    return (
        with_columns_evaluated_once(
            records, **{name: cast_field(name) for name in OBSERVATION_COLUMNS}
        )
        .withColumn("problem", F.coalesce(*map(get_field_error, OBSERVATION_COLUMNS)))
        .withColumn(
            "line",
            F.when(F.col("problem").isNotNull(), F.to_csv("_fields", _CSV_OPTIONS)),
        )
        .drop("_fields")
    )


def select_valid_rows(parsed: DataFrame, strict: bool = False) -> DataFrame:
    """Return the observations from valid lines. With ``strict``, a malformed line fails the job."""
    is_valid = F.col("problem").isNull()
    if strict:
        error_message = F.format_string("damaged CSV line (%s): %s", "problem", "line")
        is_valid = F.assert_true(is_valid, error_message).isNull()
    return parsed.filter(is_valid).select(*OBSERVATION_COLUMNS)


def select_malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines with their ``problem``."""
    return parsed.filter(F.col("problem").isNotNull()).drop(*OBSERVATION_COLUMNS)
