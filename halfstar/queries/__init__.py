"""Predefined queries over a directory of tables, each a function of `(spark, data_dir)`.

`data_dir` holds the tables defined in `halfstar.sources.tables` as `<name>.parquet`. Queries that
write output also accept `out_dir`; if omitted, they write to scratch storage that lasts until
Spark exits.

Each query with an exact expected result has a `<QUERY>_SQL` constant with the equivalent DuckDB SQL
over views of the same tables. The tests compare each query against this reference SQL.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from halfstar.queries import (
    biases,
    charts,
    estimates,
    forests,
    loading,
    predictions,
    preparation,
    profile,
    splits,
    streams,
    summaries,
)

QUERY_MODULES = (
    loading,
    preparation,
    splits,
    profile,
    summaries,
    charts,
    estimates,
    biases,
    predictions,
    forests,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(query: Callable[..., DataFrame]) -> str | None:
    """Return a query's reference DuckDB SQL, or None if it has no exact expected result."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
