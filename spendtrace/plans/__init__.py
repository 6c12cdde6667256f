"""Named queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

Amounts remain exact decimals until the final step, where they are cast to doubles. Queries that
write tables or models use scratch storage unless an output location is given.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spendtrace.plans import (
    attribution,
    campaigns,
    channels,
    customers,
    ingestion,
    models,
    quality,
    updates,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    ingestion,
    models,
    quality,
    channels,
    campaigns,
    customers,
    attribution,
    updates,
)


def named_queries() -> dict[str, Query]:
    """Return all public query functions keyed by name, in module order."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
