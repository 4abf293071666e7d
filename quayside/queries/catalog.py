"""Discover the built-in queries so the CLI can look them up by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

import quayside.queries

SUPPORT_MODULES = ("catalog", "common", "sql")


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions whose first two parameters are `spark` and `data_dir`, keyed by name."""
    module_names = (
        info.name for info in pkgutil.iter_modules(quayside.queries.__path__)
    )
    modules = (
        import_module(f"quayside.queries.{name}")
        for name in module_names
        if name not in SUPPORT_MODULES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
