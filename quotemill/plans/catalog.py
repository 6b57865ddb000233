"""Look up predefined queries by name."""

import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame

from quotemill.plans import (
    audits,
    companies,
    files,
    live,
    market,
    merges,
    models,
    quotes,
    sectors,
    series,
    tickers,
)

Query = Callable[..., DataFrame]

_QUERY_MODULES = (
    tickers,
    sectors,
    companies,
    quotes,
    files,
    merges,
    live,
    series,
    market,
    audits,
    models,
)


def get_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in module order."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query_sql(query: Query) -> str | None:
    """Return the query's DuckDB reference SQL, or ``None`` if it has none."""
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)


def get_query_description(query: Query) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(query).splitlines()[0]
