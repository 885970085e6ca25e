"""Query registry, built from the public functions in each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = (
    "plans",
    "jobs",
    "quality",
    "incremental",
    "streaming",
    "analytics",
    "learning",
)


def get_all_queries() -> dict[str, Query]:
    """Return all queries by name. Each takes a SparkSession and the path to an archive folder."""
    queries = {}
    for package in _QUERY_PACKAGES:
        module = import_module(f"tapemart.{package}.queries")
        for name, function in vars(module).items():
            if (
                inspect.isfunction(function)
                and function.__module__ == module.__name__
                and not name.startswith("_")
            ):
                queries[name] = function
    return queries
