"""Query registry used by the CLI and tests to look up queries by name."""

import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderlens.queries import (
    customers,
    dashboard,
    delivery,
    estimates,
    loading,
    models,
    reporting,
    revenue,
    sheet,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    sheet,
    revenue,
    customers,
    delivery,
    dashboard,
    reporting,
    loading,
    streams,
    estimates,
    models,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name and ordered by module."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query_sql(query: Query) -> str | None:
    """Return the query's reference SQL (the ``<NAME>_SQL`` constant in its module), or None if there is none."""
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)
