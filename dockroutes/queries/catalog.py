"""Registry for looking up predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dockroutes.queries import (
    building_blocks,
    estimates,
    fleet,
    ingest,
    learning,
    network,
    reports,
    riders,
    routes,
    station_reports,
    stations,
    stores,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    station_reports,
    reports,
    ingest,
    building_blocks,
    stores,
    routes,
    stations,
    riders,
    fleet,
    streams,
    network,
    estimates,
    learning,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def get_reference_sql(name: str) -> str | None:
    """Return a query's DuckDB reference SQL, or None if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
