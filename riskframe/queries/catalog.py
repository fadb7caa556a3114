"""Registry of all predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskframe.queries import (
    drift,
    features,
    portfolio,
    ranking,
    requests,
    splits,
    training,
)

QUERY_MODULES = (features, splits, ranking, training, requests, portfolio, drift)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
