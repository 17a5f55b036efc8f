"""Reference implementations in DuckDB SQL. The tests compare each query against its SQL file.

The statements are written for clarity on small data, and read views named after the input tables.
They may contain three kinds of placeholder:

* ``{{name}}``: another SQL file in this folder, inlined as a subquery;
* ``{{name with a=b}}``: the same, with references to file ``a`` replaced by file ``b``;
* ``{{name(x, y)}}``: a macro from ``SQL_MACROS``.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from pathlib import Path

SQL_FOLDER = Path(__file__).parent

SQL_MACROS = {
    "is_clean": (
        "temp_avg BETWEEN -50 AND 55 AND humidity BETWEEN 0 AND 100"
        " AND precipitation >= 0 AND isfinite(precipitation) AND pressure BETWEEN 900 AND 1100"
    ),
    # Decimal arithmetic, rounded half-even to one decimal place.
    "total": "round_even(sum({0}::DECIMAL(28, 9) * 10)::DOUBLE, 0) / 10 + 0",
    "mean": "round_even(sum({0}::DECIMAL(28, 9) * 10)::DOUBLE / count({0}), 0) / 10 + 0",
    "ratio": "round_even(sum({0}::DECIMAL(28, 9) * 10)::DOUBLE / {1}, 0) / 10 + 0",
    "rounded": "round_even(({0}::DECIMAL(28, 9) * 100)::DOUBLE / ({1} * 10), 0) / 10 + 0",
    "minus": "(({0})::DECIMAL(18, 1) - ({1})::DECIMAL(18, 1))::DOUBLE",
    # Strict string parsing.
    "number": (
        r"CASE WHEN regexp_full_match({0}, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')"
        " AND isfinite(try_cast({0} AS DOUBLE)) THEN try_cast({0} AS DOUBLE) END"
    ),
    "integer": r"CASE WHEN regexp_full_match({0}, '\s*[+-]?\d+\s*') THEN try_cast({0} AS INT) END",
    "is_date": "length({0}) = 10 AND try_cast({0} AS DATE)::VARCHAR = {0}",
    # Haversine distance in kilometres between two (lat, lon) points.
    "distance": (
        "2 * 6371 * asin(sqrt(least(1, sin(radians({2} - {0}) / 2) ** 2"
        " + cos(radians({0})) * cos(radians({2})) * sin(radians({3} - {1}) / 2) ** 2)))"
    ),
}

_MACRO_PATTERN = re.compile(r"\{\{(\w+)\((.*?)\)\}\}")
_SUBQUERY_PATTERN = re.compile(r"\{\{(\w+)(?: with (\w+)=(\w+))?\}\}")


def render_sql(
    name: str, folder: Path = SQL_FOLDER, swaps: Mapping[str, str] | None = None
) -> str:
    """Return the statement in ``<name>.sql`` with its placeholders expanded."""
    swaps = swaps or {}

    def expand_macro(match: re.Match[str]) -> str:
        return f"({SQL_MACROS[match[1]].format(*match[2].split(', '))})"

    def expand_subquery(match: re.Match[str]) -> str:
        nested_swaps = {**swaps, match[2]: match[3]} if match[2] else swaps
        return f"({render_sql(swaps.get(match[1], match[1]), swaps=nested_swaps)})"

    template = (folder / f"{name}.sql").read_text(encoding="utf-8")
    return _SUBQUERY_PATTERN.sub(
        expand_subquery, _MACRO_PATTERN.sub(expand_macro, template)
    )
