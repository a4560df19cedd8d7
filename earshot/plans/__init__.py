"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Queries that persist data write to a new path under the session's shared directory (see ``runtime``)
on every call. If ``output`` is given, they write under that directory instead. When rerun with the
same ``output``, reports are overwritten, while stored tables and streams resume where they stopped.

Each ``<NAME>_SQL`` constant holds the equivalent DuckDB query, used as a reference in tests.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "cleaning",
    "sessions",
    "rankings",
    "audience",
    "series",
    "forecasts",
    "learning",
    "files",
    "incremental",
    "streams",
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions defined in the topic modules, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }
