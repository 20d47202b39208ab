"""Predefined queries: functions that take a SparkSession and a directory of input tables.

Queries that run a job write its outputs to a temporary store kept until the application exits.
The ``*_sql`` modules hold equivalent DuckDB SQL, which the tests use as a reference.
"""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

QUERY_MODULES = (
    "orders",
    "loads",
    "quality",
    "sales",
    "competitors",
    "features",
    "curves",
    "pricing",
    "reports",
    "policy",
    "hindsight",
    "forecast",
    "refresh",
    "streams",
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in ``QUERY_MODULES``, keyed by name."""
    modules = (
        import_module(f"{__name__}.{module_name}") for module_name in QUERY_MODULES
    )
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
