"""Discovery of the predefined queries by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyledger import queries

Query = Callable[[SparkSession, str], DataFrame]

_HELPER_MODULES = ("catalogue", "common", "sql")


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    modules = [
        importlib.import_module(f"{queries.__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(queries.__path__)
        if module_info.name not in _HELPER_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
