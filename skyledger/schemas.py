"""Explicit schemas for the input tables. The library never uses schema inference."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Concatenate ``base_schemas`` and append ``fields`` as nullable columns."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


STATIONS_SCHEMA = build_schema(city=TEXT, lat=DOUBLE, lon=DOUBLE)

# Column order matches the observation CSV files.
OBSERVATIONS_SCHEMA = build_schema(
    city=TEXT,
    date=DATE,
    year=INT,
    month=INT,
    temp_avg=DOUBLE,
    temp_max=DOUBLE,
    temp_min=DOUBLE,
    humidity=DOUBLE,
    precipitation=DOUBLE,
    wind_speed=DOUBLE,
    wind_direction=TEXT,
    pressure=DOUBLE,
    weather=TEXT,
    lat=DOUBLE,
    lon=DOUBLE,
)
OBSERVATION_COLUMNS = tuple(OBSERVATIONS_SCHEMA.names)
OBSERVATION_TEXT_SCHEMA = build_schema(**dict.fromkeys(OBSERVATION_COLUMNS, TEXT))
MEASURES = (
    "temp_avg",
    "temp_max",
    "temp_min",
    "humidity",
    "precipitation",
    "wind_speed",
    "pressure",
)

# Natural key of a reading: one site in a city on one day.
READING_KEY = ("city", "lat", "lon", "date")

FEED_SCHEMA = build_schema(
    build_schema(update_id=LONG, received_at=TIMESTAMP), OBSERVATIONS_SCHEMA
)

# The parallel arrays in a weather API response, using the API's field names.
DAILY_ARRAYS_SCHEMA = build_schema(
    time=ArrayType(TEXT),
    temperature_2m_max=ArrayType(DOUBLE),
    temperature_2m_min=ArrayType(DOUBLE),
    temperature_2m_mean=ArrayType(DOUBLE),
    precipitation_sum=ArrayType(DOUBLE),
    windspeed_10m_max=ArrayType(DOUBLE),
    relative_humidity_2m_mean=ArrayType(DOUBLE),
    surface_pressure_mean=ArrayType(DOUBLE),
    weathercode=ArrayType(INT),
)
MEASURE_ARRAYS = tuple(name for name in DAILY_ARRAYS_SCHEMA.names if name != "time")

PAYLOADS_SCHEMA = build_schema(
    payload_id=LONG, city=TEXT, fetched_at=TIMESTAMP, daily=DAILY_ARRAYS_SCHEMA
)

RESPONSES_SCHEMA = build_schema(
    response_id=LONG,
    city=TEXT,
    fetched_at=TIMESTAMP,
    attempt=INT,
    http_status=INT,
    body=TEXT,
)

CSV_LINES_SCHEMA = build_schema(line_id=LONG, file_name=TEXT, line=TEXT)

LOOKUP_REQUESTS_SCHEMA = build_schema(
    request_id=LONG, requested_at=TIMESTAMP, route=TEXT, city=TEXT, year=INT
)
