"""Query lookup by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries import (
    files,
    insights,
    inspection,
    loads,
    maintenance,
    records,
    revenue,
    samples,
    streams,
)

_MODULES = (
    loads,
    streams,
    files,
    records,
    revenue,
    inspection,
    maintenance,
    insights,
    samples,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
