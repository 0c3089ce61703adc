"""Discovery of each package's named queries: functions that take a SparkSession and a source data directory."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "sources",
    "identity",
    "pools",
    "lending",
    "wallet",
    "features",
    "scoring",
    "monitoring",
    "modelling",
    "streaming",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each package's `queries` module, keyed by name."""
    modules = [import_module(f"scoreloom.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
