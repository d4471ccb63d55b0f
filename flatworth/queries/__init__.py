"""Predefined queries. Each takes a session and a directory of Parquet tables, and returns a DataFrame.

Queries that write files use a new directory under ``spark.checkpoint.dir``. Where a query can be expressed in
plain SQL, ``sql/<name>.sql`` holds a DuckDB reference implementation, and the tests compare the two results.
"""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from flatworth.queries import (
    cleaning,
    correlation,
    encoding,
    features,
    loading,
    profiling,
    scoring,
    splits,
    streams,
)

_QUERY_MODULES = (
    loading,
    cleaning,
    profiling,
    correlation,
    features,
    encoding,
    splits,
    scoring,
    streams,
)
_SHARED_RELATIONS = "shared_relations"


def get_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_expected_sql() -> dict[str, str]:
    """Load the reference SQL statements, keyed by query name. Each reads from views named after the tables."""
    files = sorted(
        (resources.files(__name__) / "sql").iterdir(), key=lambda file: file.name
    )
    sql_by_name = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }
    shared_sql = sql_by_name.pop(_SHARED_RELATIONS)
    return {
        name: f"{shared_sql}SELECT * FROM (\n{sql})"
        for name, sql in sql_by_name.items()
    }
