"""Predefined queries and jobs over a directory of input tables.

Every query is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Queries that
write data use a new directory under ``spark.checkpoint.dir``. Most have a ``*_SQL`` constant with
the equivalent DuckDB reference query; the tests compare the two results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the queries defined in ``module``, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__.get("return") is DataFrame
    }


def available_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    queries = {}
    for module in pkgutil.iter_modules(__path__, f"{__name__}."):
        queries |= get_module_queries(importlib.import_module(module.name))
    return queries
