"""Predefined queries over a directory of input tables.

Each query is a function of ``(spark, data_dir)``. Queries that can be expressed in plain SQL have a
DuckDB equivalent in an adjacent ``<QUERY_NAME>_SQL`` constant, and the tests compare their results.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tastetrail.plans import log_inspection, ratings, recommender, segments, traffic

QUERY_MODULES = (traffic, log_inspection, ratings, recommender, segments)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
