"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from thawline.queries import (
    cleaning,
    deliveries,
    matrices,
    questions,
    recommendations,
    steps,
    streams,
    topics,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    deliveries,
    cleaning,
    matrices,
    topics,
    questions,
    recommendations,
    streams,
    steps,
)


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in `modules` (all query modules by default), keyed by name."""
    return {
        name: function
        for module in modules or QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
