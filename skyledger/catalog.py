"""Catalog of built-in queries, keyed by name. Each query takes a SparkSession and a directory of input tables."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from skyledger import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in every ``queries`` module, keyed by name."""
    packages = [
        info.name
        for info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
        if info.ispkg
    ]
    modules = [
        import_module(f"{package}.queries")
        for package in [*packages, streaming.__name__]
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
