"""Selection of new data for incremental loads into the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.normalize import attach_coordinates
from skyledger.operators.pruning import month_range_predicate
from skyledger.operators.relational import last_per_key
from skyledger.sources.scratch import materialize


def pending_stations(stations: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the stations with no rows in ``existing``. Any row, clean or not, counts as loaded."""
    loaded_cities = existing.select("city").distinct()
    return stations.join(loaded_cities, "city", "left_anti").select(*stations.columns)


def select_earliest_payloads(
    payloads: DataFrame, stations: DataFrame, payload_ids: DataFrame | None = None
) -> DataFrame:
    """Return the earliest of the usable ``payloads`` for each station, with its coordinates.

    Selection uses only ids, so no arrays are sorted and only the selected payloads are kept.
    Callers that already have the ``city`` and ``payload_id`` of ``payloads`` can pass them as
    ``payload_ids`` to save one scan of the arrays.
    """
    ids = payloads if payload_ids is None else payload_ids
    earliest_ids = ids.groupBy("city").agg(F.min("payload_id").alias("payload_id"))
    selected = materialize(attach_coordinates(earliest_ids, stations))
    return payloads.select("city", "payload_id", "daily").join(
        selected, ["city", "payload_id"]
    )


def missing_days(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the latest payload's row for each city and date missing from ``existing``.

    ``existing`` is pruned to the candidates' month range and cities before the anti join.
    """
    join_keys = ["city", "date"]
    latest = materialize(last_per_key(candidates, join_keys, ["payload_id", "seq"]))
    cities = materialize(latest.select("city").distinct())
    loaded = existing.filter(month_range_predicate(latest)).join(
        cities, "city", "left_semi"
    )
    return latest.join(loaded.select(*join_keys).distinct(), join_keys, "left_anti")
