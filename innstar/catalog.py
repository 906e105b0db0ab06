"""Discovery of built-in queries by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

# Subpackages to scan for warehouse queries.
PACKAGES = ("audits", "frontdesk", "marts", "models", "plans", "reports", "streaming")


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return public functions that require exactly ``spark`` and ``source_dir``, keyed by name."""
    packages = (importlib.import_module(f"innstar.{name}") for name in PACKAGES)
    modules = (
        importlib.import_module(module_info.name)
        for package in packages
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
        if _get_required_params(function) == ["spark", "source_dir"]
    }


def _get_required_params(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
