"""Predefined queries. Each takes a SparkSession and the input table directory and returns a DataFrame.

Queries that run a job publish to scratch storage and return the persisted output. Each module has a
companion ``*_sql`` module with equivalent DuckDB SQL, which the tests use as a reference.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in this package's query modules, keyed by name."""
    module_names = [
        info.name
        for info in pkgutil.iter_modules(__path__, f"{__name__}.")
        if not info.name.endswith("_sql")
    ]
    return {
        name: query
        for module in map(importlib.import_module, module_names)
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
