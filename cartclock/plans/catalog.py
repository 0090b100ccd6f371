"""Discovery of named queries for the CLI."""

import inspect
from types import ModuleType

from cartclock.plans import (
    anomalies,
    evaluation,
    exploration,
    features,
    forecasts,
    loading,
    profiles,
    streams,
)
from cartclock.plans.inputs import Query

_QUERY_MODULES = (
    loading,
    features,
    exploration,
    profiles,
    anomalies,
    forecasts,
    evaluation,
    streams,
)


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a module, keyed by name."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: func
        for name, func in functions
        if func.__module__ == module.__name__ and not name.startswith("_")
    }


def get_named_queries() -> dict[str, Query]:
    """Return all named queries."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in get_module_queries(module).items()
    }
