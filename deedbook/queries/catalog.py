"""Registry of queries by name, used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from deedbook.queries import (
    cleaning,
    dashboard,
    exploration,
    extracts,
    jobs,
    kpis,
    models,
    quality,
    statistics,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    cleaning,
    quality,
    kpis,
    exploration,
    statistics,
    models,
    dashboard,
    extracts,
    jobs,
    streams,
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
