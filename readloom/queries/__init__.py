"""Predefined queries. Each takes a session and a dataset directory (see ``sources.dataset``) and returns a DataFrame.

Queries run the operators and jobs on the dataset's tables with default settings. Any output is written to
a new scratch directory; call the jobs and sinks directly to write to a permanent location.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in this package's modules, keyed by name."""
    modules = [
        import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
        if not module_info.ispkg
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
