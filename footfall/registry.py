"""Registry of all queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_MODULES = (
    "plans.queries",
    "plans.steps",
    "upkeep.queries",
    "behaviour.queries",
    "streaming.queries",
    "sketches.queries",
    "graphs.queries",
    "models.queries",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query modules' public functions by name. Each takes a SparkSession and a folder of input tables."""
    modules = (import_module(f"{__package__}.{name}") for name in _MODULES)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
