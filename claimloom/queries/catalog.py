"""Discover the predefined queries and index them by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from claimloom.queries import (
    audits,
    changes,
    cleaning,
    dashboard,
    estimates,
    extracts,
    models,
    networks,
    reports,
    summary,
)

QUERY_MODULES = (
    cleaning,
    summary,
    dashboard,
    reports,
    audits,
    extracts,
    changes,
    estimates,
    networks,
    models,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in ``QUERY_MODULES``, keyed by name."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
