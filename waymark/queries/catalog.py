"""Look up queries and their reference SQL by name."""

import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from waymark.queries import (
    changes,
    files,
    graph,
    models,
    network,
    quality,
    requests,
    routes,
    sampling,
    spatial,
    streams,
    text,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    files,
    text,
    graph,
    requests,
    routes,
    changes,
    quality,
    spatial,
    network,
    streams,
    sampling,
    models,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's DuckDB reference SQL, or ``None`` if it has none."""
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)
