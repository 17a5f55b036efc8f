"""Dashboard queries over the result tables: lists, lookups and the overview."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.relational import with_global_aggregates
from skyledger.sources.scratch import checkpoint, run_with_row_count

# Fallback year for the overview when there are no results.
DEFAULT_LATEST_YEAR = 2024
OVERVIEW_RESULTS = ("city_avg_temp", "city_temp_extremes", "extreme_weather")

# Maps each queryable result table to the request fields used as its lookup keys.
LOOKUP_ROUTES = {
    "city_avg_temp": ("city",),
    "monthly_precipitation": ("city", "year"),
    "seasonal_comparison": ("city",),
}


def list_cities(city_avg_temp: DataFrame) -> DataFrame:
    """Return the cities that have results, in code-point order."""
    return city_avg_temp.select("city").distinct().orderBy("city")


def list_years(city_avg_temp: DataFrame) -> DataFrame:
    """Return the years that have results, in ascending order."""
    return city_avg_temp.select("year").distinct().orderBy("year")


def avg_temp_for_city(city_avg_temp: DataFrame, city: str) -> DataFrame:
    """Return a city's yearly mean temperatures, or no rows for an unknown city."""
    return city_avg_temp.filter(F.col("city") == city).orderBy("year")


def precipitation_for_city_year(
    monthly_precipitation: DataFrame, city: str, year: int
) -> DataFrame:
    """Return a city's monthly precipitation totals for the given year."""
    predicate = (F.col("city") == city) & (F.col("year") == year)
    return monthly_precipitation.filter(predicate).orderBy("month")


def seasons_for_city(seasonal_comparison: DataFrame, city: str) -> DataFrame:
    """Return a city's seasonal statistics for all years."""
    return seasonal_comparison.filter(F.col("city") == city).orderBy("year", "season")


def answer_requests(requests: DataFrame, route: str, result: DataFrame) -> DataFrame:
    """Join the requests on ``route`` to ``result``, with ``request_id`` as the first column.

    Even a hot key has few result rows, so adaptive query execution can split its requests
    across tasks and replicate those rows to each.
    """
    join_keys = list(LOOKUP_ROUTES[route])
    route_requests = requests.filter(F.col("route") == route).select(
        "request_id", *join_keys
    )
    return route_requests.join(result, join_keys).select("request_id", *result.columns)


def unanswered_requests(requests: DataFrame, city_avg_temp: DataFrame) -> DataFrame:
    """Report the lookups that return no rows, with their request count and failure reason.

    An unknown city gets a ``suggestion`` if a known one differs only in case or surrounding spaces.
    """
    year_routes = [route for route, keys in LOOKUP_ROUTES.items() if "year" in keys]
    requires_year = F.col("route").isin(year_routes)
    normalized_name = F.lower(F.trim("city")).alias("loose_name")
    known_cities = checkpoint(
        city_avg_temp.groupBy("city").agg(F.collect_set("year").alias("years"))
    )
    suggestions = known_cities.groupBy(normalized_name).agg(
        F.min("city").alias("suggestion")
    )
    reason = (
        F.when(~F.col("route").isin(*LOOKUP_ROUTES), "unknown_route")
        .when(F.col("years").isNull(), "unknown_city")
        .when(
            requires_year & ~F.array_contains("years", F.col("year")).eqNullSafe(True),
            "no_year",
        )
    )
    return (
        requests.groupBy(
            "route", "city", F.when(requires_year, F.col("year")).alias("year")
        )
        .agg(F.count("*").alias("request_count"))
        .join(known_cities, "city", "left")
        .select("*", reason.alias("reason"), normalized_name)
        .filter(F.col("reason").isNotNull())
        .join(suggestions, "loose_name", "left")
        .withColumn("suggestion", F.when(F.col("years").isNull(), F.col("suggestion")))
        .select("route", "city", "year", "request_count", "reason", "suggestion")
    )


def latest_year_temps(city_avg_temp: DataFrame) -> DataFrame:
    """Return the mean temperatures for the latest year overall, omitting cities that lack it."""
    return city_avg_temp.filter(
        F.col("year") == city_avg_temp.agg(F.max("year")).scalar()
    )


def overview(
    city_avg_temp: DataFrame, city_temp_extremes: DataFrame, extreme_weather: DataFrame
) -> DataFrame:
    """Return one row per city with its latest mean, record temperatures and extreme days.

    ``latest_year`` and ``city_count`` describe ``city_avg_temp`` as a whole and repeat on every
    row. If all inputs are empty, a single row is returned with only those two columns set.
    """
    latest_per_city = city_avg_temp.groupBy("city").agg(
        F.max("year").alias("last_year"),
        F.max_by("avg_temp", "year").alias("last_temp"),
    )
    cities, row_count = run_with_row_count(
        checkpoint,
        latest_per_city.join(city_temp_extremes, "city", "full").join(
            extreme_weather, "city", "full"
        ),
    )
    if not row_count:
        cities = cities.agg(*[F.first(name).alias(name) for name in cities.columns])
    global_aggregates = {
        "latest_year": F.coalesce(F.max("last_year"), F.lit(DEFAULT_LATEST_YEAR)),
        "city_count": F.count("last_year"),
    }
    has_latest_year = F.col("last_year") == F.col("latest_year")
    return with_global_aggregates(cities, **global_aggregates).select(
        "city",
        *global_aggregates,
        F.when(has_latest_year, F.col("last_temp")).alias("latest_avg_temp"),
        *cities.drop(*latest_per_city.columns).columns,
    )


def preview(observations: DataFrame, num_rows: int = 4) -> DataFrame:
    """Return the first rows ordered by all columns, numbered in ``seq``, without a full sort."""
    top_rows = observations.orderBy(*observations.columns).limit(num_rows)
    sorted_rows = top_rows.agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("rows")
    )
    return sorted_rows.select(F.posexplode("rows")).select(
        (F.col("pos") + 1).alias("seq"), "col.*"
    )
