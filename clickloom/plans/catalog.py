"""Look up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickloom.plans import (
    attribution,
    audience,
    ingestion,
    insights,
    metrics,
    models,
    sessions,
    stores,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            ingestion,
            sessions,
            attribution,
            metrics,
            stores,
            insights,
            streams,
            audience,
            models,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a predefined query against a data directory."""
    queries = all_queries()
    if name not in queries:
        raise ValueError(
            f"There is no query {name}. Choose one of: {', '.join(queries)}."
        )
    return queries[name](spark, data_dir)
