"""Tests that check the spatial searches against brute-force pairwise comparisons."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from skyledger.queries import spatial
from skyledger.queries.sql import render_sql
from skyledger.schemas import LONG, STATIONS_SCHEMA, build_schema
from skyledger.session import session_settings
from skyledger.sources.inputs import read_input
from skyledger.spatial.components import with_component
from skyledger.spatial.neighbours import nearest_stations
from skyledger.spatial.regions import station_regions
from tests.support import (
    assert_rows_equal,
    clean_rows,
    find_connected_components,
    frame,
    run_sql,
    station,
    to_pandas,
    write_tables,
)


@pytest.fixture(scope="module")
def scattered_dir(tmp_path_factory):
    """Write global stations with clusters of varying density, duplicate coordinates and a grid."""
    rng = random.Random(3)
    coords = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    for lat, lon, stddev in [
        (30, 110, 1),
        (0, 180, 0.7),
        (89.8, 0, 0.2),
        (-40, -70, 1e-5),
    ]:
        for _ in range(100):
            sampled_lon = rng.uniform(-180, 180) if lat > 80 else rng.gauss(lon, stddev)
            coords.append(
                (min(rng.gauss(lat, stddev), 90.0), (sampled_lon + 180) % 360 - 180)
            )
    coords += [(30.0, 110.0)] * 40 + [(0.0, 180.0), (0.0, -180.0)]
    coords += [
        (row * 0.2, 20 + column * 0.23) for row in range(-3, 4) for column in range(5)
    ]
    rng.shuffle(coords)
    stations = [station(f"S{i}", *coord) for i, coord in enumerate(coords)]
    return write_tables(tmp_path_factory.mktemp("scattered"), stations=stations)


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_nearest_stations_are_exact_at_any_density(spark, scattered_dir, coalesce):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": coalesce}
    ):
        actual = spatial.nearest_stations(spark, scattered_dir)
    assert_rows_equal(actual, run_sql(scattered_dir, render_sql("nearest_stations")))


def test_nearest_stations_returns_all_neighbours_when_fewer_than_k(spark):
    antipodes = [station("A", 10.0, 20.0), station("B", -10.0, -160.0)]
    assert (
        nearest_stations(frame(spark, antipodes[:1], STATIONS_SCHEMA)).collect() == []
    )
    assert_rows_equal(
        nearest_stations(frame(spark, antipodes, STATIONS_SCHEMA)),
        [("A", 1, "B", 20015.087), ("B", 1, "A", 20015.087)],
    )


@pytest.mark.parametrize("direct_limit", [2, 4096])
def test_regions_are_exact_with_subdivision_or_direct_comparison(
    spark, scattered_dir, direct_limit
):
    actual = station_regions(
        read_input(spark, scattered_dir, "stations"), direct_limit=direct_limit
    )
    assert_rows_equal(actual, run_sql(scattered_dir, render_sql("station_regions")))


def test_connected_components_handle_star_isolated_nodes_and_long_chain(spark):
    star = [(2, node) for node in range(2, 200)]
    chain = list(itertools.pairwise(range(200, 20_000)))
    edges = frame(
        spark, [{"a": a, "b": b} for a, b in star + chain], build_schema(a=LONG, b=LONG)
    )
    groups = to_pandas(with_component(spark.range(20_000), "id", edges)).groupby(
        "component"
    )["id"]
    expected = [[0], [1], list(range(2, 200)), list(range(200, 20_000))]
    assert sorted(sorted(members) for _, members in groups) == expected


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_heat_events_match_flood_fill(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    hot_days = clean_rows(data_dir).query("temp_max > 35")
    keys = [
        hot_days["date"],
        np.floor(hot_days["lat"]).astype(int),
        np.floor(hot_days["lon"]).astype(int),
    ]
    peak_temps = hot_days.groupby(keys)["temp_max"].max().to_dict()

    def get_neighbours(cell_day):
        date, lat, lon = cell_day
        offsets = itertools.product((-1, 0, 1), repeat=3)
        return [
            (date + np.timedelta64(d, "D"), lat + y, lon + x) for d, y, x in offsets
        ]

    expected = [
        (
            min(event)[0].date(),
            *min(event)[1:],
            max(event)[0].date(),
            len(event),
            len({member[1:] for member in event}),
            max(peak_temps[member] for member in event),
        )
        for event in find_connected_components(peak_temps, get_neighbours)
    ]
    assert_rows_equal(spatial.regional_heat_events(spark, data_dir), expected)
