"""Query discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chalkline.queries import (
    event_reports,
    event_streams,
    ingest,
    order_loads,
    predictions,
    sales,
    sheet,
    social_reports,
    topic,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    sheet,
    order_loads,
    sales,
    ingest,
    social_reports,
    topic,
    event_streams,
    event_reports,
    predictions,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
