"""Small input tables covering edge cases. All names and malformed values are synthetic."""

from __future__ import annotations

import csv
import io
import math
import random

from skyledger.schemas import OBSERVATION_COLUMNS
from tests.support import (
    daily,
    day,
    timestamp_at_hour,
    observation,
    make_payload,
    response,
    station,
    update,
)

LISTED_STATIONS = {
    "Port": (-0.4, -0.3),
    "port": (-0.45, -0.35),
    "Port ": (-0.4, -0.3),
    'Mast, "Old"': (-0.9, -0.1),
    "Caf\u00e9": (0.2, 0.1),
    "Cafe\u0301": (-5.0, -10.0),
    "𠮷屿": (10.2, 179.95),
    "Ａ屿": (10.25, -179.9),
    "#back\\slash": (89.7, 20.0),
    "two\nlines": (89.8, -160.0),
}
UNLISTED_STATIONS = {"retired": (-0.6, -0.6)}
PENDING_STATIONS = {
    "new, one": (-90.0, 0.0),
    "new two ": (-89.9, 180.0),
    "never answers": (45.0, -180.0),
}

FAULT_OVERRIDES = [
    {"humidity": None},
    {"pressure": None},
    {"pressure": 899.9},
    {"pressure": 650.0},
    {"pressure": 1100.0},
    {"temp_avg": 55.0},
    {"temp_avg": -50.1},
    {"humidity": 100.1},
    {"precipitation": -0.1},
    {"precipitation": 50.0},
    {"temp_max": 99.9},
    {"temp_min": -99.9},
    {"wind_speed": -1.0},
    {"wind_speed": 4000000000.5},
    {"weather": "未知"},
]
NUMERIC_STRING_CASES = [
    *("+.5", "7.", "1e1", " 3\t"),
    *(None, "", " ", "NaN", "inf", "1e999", "2,5", "2.5F", "５"),
]


def _generate_weather(rng: random.Random, date) -> dict:
    """Generate coarse weather values so that ties and boundary values are common."""
    temp = round(12 - 20 * math.cos(date.toordinal() / 58.1) + rng.gauss(0, 3)) / 1.0
    temp = round(temp + rng.choice([0, 0.1, 0.5]), 1)
    base_values = {
        "temp_avg": temp,
        "temp_max": float(round(temp + 4)),
        "temp_min": float(round(temp - 4)),
        "humidity": float(rng.randrange(0, 101, 5)),
        "precipitation": rng.choice([0.0, 0.0, 0.0, 0.9, 1.0, 2.5, 50.1]),
        "wind_speed": rng.choice([0.0, 1.1, 2.4]),
    }
    return {
        **base_values,
        **(rng.choice(FAULT_OVERRIDES) if rng.random() < 0.08 else {}),
    }


def _generate_observations(rng: random.Random) -> list[dict]:
    rows = [
        observation("one day", "1969-12-31"),
        observation("highland", pressure=650.0),
    ]
    for index, (city, (lat, lon)) in enumerate(
        {**LISTED_STATIONS, **UNLISTED_STATIONS}.items()
    ):
        for offset in range(1900 if index < 2 else 500):
            date = day("2019-12-20", offset)
            if rng.random() < 0.03 or (index == 1 and date.year == 2022):
                continue
            row = observation(
                city, date, lat=lat, lon=lon, **_generate_weather(rng, date)
            )
            if 8 <= offset < 16:
                row["temp_avg"] = 0.0
            rows += [row] * rng.choice([1] * 20 + [2])
            if index == 0 or rng.random() < 0.02:
                coords = {"lat": rng.choice([lat, lat - 1]), "lon": lon}
                rows.append(
                    observation(city, date, **coords, **_generate_weather(rng, date))
                )
    rng.shuffle(rows)
    return rows


def _generate_feed(rng: random.Random) -> list[dict]:
    rows = [update(0, 0, "one day", "1969-12-31", humidity=None)]
    for update_id in range(1, 400):
        city, (lat, lon) = rng.choice(
            list({**LISTED_STATIONS, **UNLISTED_STATIONS}.items())
        )
        date = day(rng.choice(["2020-02-25", "2025-12-27"]), rng.randrange(10))
        values = {"lat": lat, "lon": lon, **_generate_weather(rng, date)}
        row = update(update_id, 24 * rng.randrange(50), city, date, **values)
        rows += [row] * rng.randint(1, 2)
    rng.shuffle(rows)
    return rows


def _generate_responses(rng: random.Random) -> list[tuple[str, dict | None]]:
    def sample_values(choices: list, count: int) -> list:
        return [rng.choice(choices) for _ in range(count)]

    malformed = [
        None,
        daily(),
        daily(time=None),
        daily("2024-02-30"),
        daily("2024-01-01", None),
        daily("2024-1-1"),
        daily("2024-01-01", weathercode=None),
        daily("2024-01-01", "2024-01-02", precipitation_sum=[1.0]),
    ]
    responses = [(city, arrays) for city in PENDING_STATIONS for arrays in malformed]
    for city in ["new, one", "new two ", "Port", "retired"] * 3:
        dates = [
            str(day("2020-02-26", rng.choice([0, 1, 2, 3, 4, 3000]))) for _ in range(8)
        ]
        arrays = daily(
            *dates,
            temperature_2m_mean=sample_values(
                [0.15, 0.25, 0.35, -0.04, 55.05, 55.06, None], 9
            ),
            precipitation_sum=sample_values([None, -0.05, 1.45], 8),
            windspeed_10m_max=sample_values([None, 0.9, 2.7, 11.7, 0.54, 20.0], 8),
            relative_humidity_2m_mean=sample_values([None, 100.05, 40.0, 60.0], 10),
            weathercode=sample_values([None, 4, 1, 61, 99], 9),
        )
        responses.append((city, arrays))
    return responses


def _generate_text_rows(rng: random.Random, observations: list[dict]) -> list[dict]:
    rows = [
        dict(zip(OBSERVATION_COLUMNS, OBSERVATION_COLUMNS)),
        dict.fromkeys(OBSERVATION_COLUMNS),
    ]
    for row in observations:
        text_row = {
            name: "" if value is None else str(value) for name, value in row.items()
        }
        if rng.random() < 0.3:
            text_row[rng.choice(OBSERVATION_COLUMNS)] = rng.choice(NUMERIC_STRING_CASES)
        if rng.random() < 0.3:
            text_row[
                rng.choice(["temp_avg", "temp_max", "precipitation", "wind_speed"])
            ] = "41.25"
        rows.append(text_row)
    return rows


def _generate_csv_lines(rng: random.Random, text_rows: list[dict]) -> list[dict]:
    lines = [""]
    for row in text_rows:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(row.values())
        line = buffer.getvalue().replace("\n", " ")
        lines.append(
            rng.choice(
                [line] * 12 + [line[:9], line[:50], line + ",x", line + ',"open']
            )
        )
    return [
        {"line_id": n, "file_name": "a.csv", "line": line}
        for n, line in enumerate(lines)
    ]


def _generate_requests(rng: random.Random) -> list[dict]:
    routes = [
        "city_avg_temp",
        "monthly_precipitation",
        "seasonal_comparison",
        "City_Avg_Temp",
    ]
    return [
        {
            "request_id": request_id,
            "requested_at": timestamp_at_hour(request_id),
            "route": rng.choice(routes),
            "city": rng.choice([*LISTED_STATIONS, "PORT", "highland"]),
            "year": rng.choice([None, 2020, 2022, 1900]),
        }
        for request_id in range(120)
    ]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    observations = _generate_observations(rng)
    responses = _generate_responses(rng)
    text_rows = _generate_text_rows(rng, observations[:600])
    return {
        "stations": [
            station(city, *coords)
            for city, coords in {**LISTED_STATIONS, **PENDING_STATIONS}.items()
        ],
        "observations": observations,
        "observation_feed": _generate_feed(rng),
        "payloads": [
            make_payload(index, *response_args)
            for index, response_args in enumerate(responses)
        ],
        "responses": [
            response(
                index, *response_args, status=rng.choice([200, 200, 200, 429, None])
            )
            for index, response_args in enumerate(responses)
        ],
        "dirty_csv": text_rows,
        "csv_lines": _generate_csv_lines(rng, text_rows),
        "lookup_requests": _generate_requests(rng),
    }
