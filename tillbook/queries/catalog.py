"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillbook.queries import (
    billing,
    estimates,
    live,
    loading,
    maintenance,
    posting,
    reporting,
)

QUERY_MODULES = (loading, posting, billing, maintenance, reporting, live, estimates)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by function name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
