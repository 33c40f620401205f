"""Catalog of jobs and reports that can be run by name against a directory of tables."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyflow import plans

Query = Callable[[SparkSession, str], DataFrame]


def table_queries() -> dict[str, Query]:
    """Discover the public functions in :mod:`tallyflow.plans` that take ``(spark, tables)``."""
    queries = {}
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        functions = inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        for name, function in functions:
            parameters = list(inspect.signature(function).parameters)
            if parameters[:2] == ["spark", "tables"] and _is_own_query(
                name, function, module.name
            ):
                queries[name] = function
    return dict(sorted(queries.items()))


def _is_own_query(name: str, function: Callable, module_name: str) -> bool:
    return function.__module__ == module_name and not name.startswith(
        ("_", "read_", "stream_")
    )
