"""Query registry. A query takes a session, an input folder and settings, and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_PACKAGES = (
    "jobs",
    "plans",
    "audits",
    "insights",
    "streaming",
    "identity",
    "sketches",
    "models",
)
_STEP_MODULES = ("storage", "filters", "joins", "aggregates", "windows", "scalars")


def all_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module and the step modules, by name."""
    module_names = [f"{package}.queries" for package in _PACKAGES] + [
        f"steps.{step}" for step in _STEP_MODULES
    ]
    modules = [import_module(f"recohort.{name}") for name in module_names]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
