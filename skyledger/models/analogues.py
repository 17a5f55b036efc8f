"""Find cities with similar annual temperature profiles by approximate nearest-neighbour search.

Exact search in twelve dimensions is close to quadratic. Instead, cities are sorted along several
randomly rotated Z-order curves, each curve is partitioned into equal-sized blocks, and every block
is searched by brute force. Using several curves recovers neighbours split by a block boundary. The
cost is linear in the number of cities, and duplicate profiles cannot skew block sizes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.daily import climate_profiles
from skyledger.operators.relational import with_row_number, top_n_per_group
from skyledger.sources.scratch import checkpoint, run_with_row_count

# Curve coordinates are quantised to 16 bits at 1/64 degree resolution. The 1,024-degree range fits
# any rotation of twelve valid temperatures with room for a random shift.
_STEPS_PER_DEGREE = 64
_SHIFT_DEGREES = (256, 768)


def _curve_positions(profiles: np.ndarray, curve_id: int) -> list[bytes]:
    rng = np.random.default_rng(curve_id)
    num_months = profiles.shape[1]
    rotation, _ = np.linalg.qr(rng.normal(size=(num_months, num_months)))
    transformed = profiles @ rotation + rng.uniform(*_SHIFT_DEGREES, num_months)
    quantised = (transformed * _STEPS_PER_DEGREE).clip(0, 2**16 - 1).astype(">u2")
    bits = np.unpackbits(quantised[:, :, None].view(np.uint8), axis=2)
    interleaved = np.packbits(
        bits.transpose(0, 2, 1).reshape(len(profiles), -1), axis=1
    )
    return [position.tobytes() for position in interleaved]


def _search_block(block: pd.DataFrame, k: int) -> pd.DataFrame:
    block = block.sort_values("city")
    cities = block["city"].to_numpy()
    profiles = np.stack(block["monthly_temps"])
    # Squared distances minus each row's own squared norm, which does not affect the ranking.
    partial_distances = (profiles**2).sum(axis=1) - 2 * profiles @ profiles.T
    row_idx = np.arange(len(cities))
    matches = [row_idx]
    for _ in range(min(k, len(cities) - 1)):
        partial_distances[row_idx, matches[-1]] = np.inf
        matches.append(partial_distances.argmin(axis=1))
    query = np.tile(row_idx, len(matches))[len(row_idx) :]
    nearest = np.concatenate(matches)[len(row_idx) :]
    distance = np.linalg.norm(profiles[query] - profiles[nearest], axis=1)
    return pd.DataFrame(
        {"city": cities[query], "analogue": cities[nearest], "distance": distance}
    )


def nearest_profiles(
    profiles: DataFrame, k: int = 3, num_curves: int = 32, block_size: int = 96
) -> DataFrame:
    """Find each city's ``k`` approximate nearest neighbours by ``monthly_temps``.

    Reported distances are exact. Increasing ``num_curves`` or ``block_size`` improves recall at a
    proportional cost.
    """
    profiles, city_count = run_with_row_count(
        checkpoint, profiles.select("city", "monthly_temps")
    )
    num_blocks = max(city_count // max(block_size, k + 1), 1)

    def add_curve_positions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            temps = np.stack(batch["monthly_temps"])
            for curve_id in range(num_curves):
                yield batch.assign(
                    curve=curve_id, position=_curve_positions(temps, curve_id)
                )

    indexed_profiles = profiles.mapInPandas(
        add_curve_positions,
        "city string, monthly_temps array<double>, curve int, position binary",
    )
    candidates = (
        with_row_number(indexed_profiles, ["curve"], ["position", "city"], "rank")
        .withColumn(
            "block", F.floor((F.col("rank") - 1) / (max(city_count, 1) / num_blocks))
        )
        .drop("position", "rank")
        .groupBy("curve", "block")
        .applyInPandas(
            lambda block: _search_block(block, k),
            "city string, analogue string, distance double",
        )
        .repartition("city")
        .groupBy("city", "analogue")
        .agg(F.min("distance").alias("distance"))
    )
    nearest = top_n_per_group(candidates, ["city"], ["distance", "analogue"], k)
    return nearest.select("city", "place", "analogue", "distance")


def climate_analogues(observations: DataFrame, k: int = 3) -> DataFrame:
    """Return the closest matches for each city with clean rows in all twelve calendar months."""
    return nearest_profiles(climate_profiles(observations), k)
