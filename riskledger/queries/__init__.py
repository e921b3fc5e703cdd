"""Predefined queries over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output use a new
directory under ``spark.checkpoint.dir``. Each module has a ``<module>_sql`` counterpart with
equivalent DuckDB SQL, which the tests use as a reference implementation.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "sources",
    "ledger",
    "profiles",
    "features",
    "models",
    "monitoring",
    "portfolio",
    "streams",
)


def catalogue() -> dict[str, Query]:
    """Return the public query functions defined in the ``AREAS`` modules, keyed by name."""
    modules = (importlib.import_module(f"{__name__}.{area}") for area in AREAS)
    return {
        name: member
        for module in modules
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }
