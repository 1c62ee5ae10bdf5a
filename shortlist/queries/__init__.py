"""Predefined queries over a directory of standard tables (see ``sources.tables``).

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write its
output to a scratch folder that lasts for the lifetime of the application. Each ``*_SQL`` constant
is the equivalent query in DuckDB SQL, and the tests compare the two results.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "ingest",
    "history",
    "features",
    "retrieval",
    "evaluation",
    "monitoring",
)


def find_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """Look up a query function by name across all topic modules."""
    for topic in TOPICS:
        module = import_module(f"{__name__}.{topic}")
        query = getattr(module, name, None)
        if (
            not name.startswith("_")
            and getattr(query, "__module__", None) == module.__name__
        ):
            return query
    raise ValueError(f"there is no query named {name!r}")
