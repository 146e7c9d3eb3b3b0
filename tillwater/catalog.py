"""Discover named queries: public functions in job modules that take ``(spark, tables_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tillwater import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def iter_job_modules(sql: bool = False) -> Iterator[ModuleType]:
    """Yield the batch and streaming job modules, or their SQL equivalents if ``sql`` is true."""
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            if module_info.name.endswith("_sql") == sql:
                yield importlib.import_module(module_info.name)


def get_named_queries() -> dict[str, Query]:
    """Return all queries keyed by name, ordered by the module that defines them."""
    return {
        name: function
        for module in iter_job_modules()
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "tables_dir"]
    }
