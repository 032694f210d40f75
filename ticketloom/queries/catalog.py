"""Discovery of the predefined queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ticketloom import queries


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return this package's public functions whose first parameters are ``spark`` and ``source``, keyed by name."""
    registry = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            is_public_definition = (
                function.__module__ == module.name and not name.startswith("_")
            )
            if is_public_definition and list(inspect.signature(function).parameters)[
                :2
            ] == ["spark", "source"]:
                registry[name] = function
    return dict(sorted(registry.items()))
