"""Registry of predefined queries: the public functions of the query modules, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from landfall.queries import (
    bucket,
    fetching,
    ingestion,
    municipalities,
    payloads,
    promotion,
    recovery,
    streams,
)


def discover_queries(
    *modules: ModuleType,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = discover_queries(
    bucket, fetching, payloads, ingestion, promotion, municipalities, streams, recovery
)
