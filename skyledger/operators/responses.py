"""Parse the weather service's raw HTTP responses into payloads."""

from __future__ import annotations

from http import HTTPStatus

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from skyledger.operators.payloads import USABLE, validate_daily_arrays
from skyledger.operators.relational import with_columns_evaluated_once
from skyledger.schemas import DAILY_ARRAYS_SCHEMA, TEXT, build_schema

# Spark stops parsing after the first JSON value, so it would accept a body with trailing content.
# To detect that, wrap the body in an array where it must be followed directly by a sentinel item.
# The sentinel holds the body's own hash, so the body cannot forge it.
_ENVELOPE_TEMPLATE = '{"items":[%s,{"end_of_body":"%s"}]}'
_ENVELOPE_SCHEMA = build_schema(
    items=ArrayType(build_schema(daily=DAILY_ARRAYS_SCHEMA, end_of_body=TEXT)),
    unreadable=TEXT,
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse responses, adding the ``daily`` and ``verdict`` columns that payload operators use.

    In addition to the payload verdicts, a response can be 'timeout', 'http_error', 'empty_body'
    or 'bad_json'. The last covers HTML pages, truncated JSON and array elements of the wrong type.
    """
    status, body = F.col("http_status"), F.col("body")
    body_hash = F.sha2(body, 256)
    envelope = F.when(
        status == HTTPStatus.OK.value,
        F.format_string(_ENVELOPE_TEMPLATE, body, body_hash),
    )
    parsed = with_columns_evaluated_once(
        responses, _json=F.from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    items = F.col("_json.items")
    hash_matches = F.get(items, 1)["end_of_body"].eqNullSafe(body_hash)
    parsed = with_columns_evaluated_once(
        parsed, _is_whole=F.col("_json.unreadable").isNull() & hash_matches
    )
    is_valid_json = F.col("_is_whole")
    daily = F.when(is_valid_json, F.get(items, 0)["daily"])
    verdict = (
        F.when(status.isNull(), "timeout")
        .when(status != HTTPStatus.OK.value, "http_error")
        .when(body.isNull() | (body == ""), "empty_body")
        .when(~is_valid_json, "bad_json")
        .otherwise(validate_daily_arrays(F.col("daily")))
    )
    validated = parsed.withColumn("daily", daily).withColumn("verdict", verdict)
    return validated.drop("_json", "_is_whole")


def fetch_outcomes(responses: DataFrame) -> DataFrame:
    """Count each city's fetch attempts by outcome, with the time of its latest usable response."""
    verdict = F.col("verdict")
    outcome = (
        F.when(verdict == USABLE, "usable")
        .when(verdict == "timeout", "timed_out")
        .when(
            F.col("http_status") == HTTPStatus.TOO_MANY_REQUESTS.value, "rate_limited"
        )
        .when(verdict == "http_error", "failed")
        .otherwise("unusable")
    )
    counts = [
        F.count_if(F.col("outcome") == name).alias(name)
        for name in ("usable", "unusable", "rate_limited", "failed", "timed_out")
    ]
    usable_at = F.when(F.col("outcome") == "usable", F.col("fetched_at"))
    return (
        with_columns_evaluated_once(parse_responses(responses), outcome=outcome)
        .groupBy("city")
        .agg(
            F.count("*").alias("attempts"),
            *counts,
            F.max(usable_at).alias("last_usable_at"),
        )
    )
