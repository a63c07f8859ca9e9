"""Registry of named queries for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from patronlake.plans import (
    campaigns,
    layers,
    models,
    profiling,
    quality,
    questions,
    raw_input,
    streams,
)

_QUERY_MODULES = (
    raw_input,
    layers,
    quality,
    profiling,
    questions,
    campaigns,
    models,
    streams,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
