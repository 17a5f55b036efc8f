"""Test built-in queries against their reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from skyledger.queries.catalogue import discover_queries
from skyledger.queries.sql import SQL_FOLDER, render_sql
from tests.support import assert_rows_equal, run_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = sorted(
    name for name in QUERIES if (SQL_FOLDER / f"{name}.sql").exists()
)

# These queries return unrounded doubles, whose last digits depend on summation order.
UNROUNDED_QUERIES = {
    "degree_days",
    "fill_short_gaps",
    "grid_climate_rollup",
    "neighbour_correlation",
    "rolling_temp_mean",
    "temperature_map",
    "warming_rates",
}


@pytest.fixture(scope="module")
def outputs(spark, request):
    """Submit the selected tests' queries to a thread pool up front and yield their futures."""

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark.newSession(), data_dir).toArrow()

    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if "outputs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, tables): pool.submit(run_query, name, request.getfixturevalue(tables))
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(outputs, request, name, tables):
    actual = outputs[name, tables].result()
    expected = run_sql(request.getfixturevalue(tables), render_sql(name))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows or tables == "empty_dir"
    assert_rows_equal(
        actual, expected, tolerance=1e-9 if name in UNROUNDED_QUERIES else 0.0
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", sorted(QUERIES.keys() - QUERIES_WITH_SQL))
def test_query_without_sql_returns_rows_unless_input_is_empty(outputs, name, tables):
    assert bool(outputs[name, tables].result().num_rows) == (tables != "empty_dir")
