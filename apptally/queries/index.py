"""Registry of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from apptally.queries import (
    audits,
    catalog,
    history,
    merges,
    models,
    pages,
    rankings,
    records,
    reports,
    runs,
    streams,
)

_QUERY_MODULES = (
    audits,
    catalog,
    history,
    merges,
    models,
    pages,
    rankings,
    records,
    reports,
    runs,
    streams,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
