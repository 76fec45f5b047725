"""Discovery of runs, audits, reports and estimates by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

QUERY_PACKAGES = ("runs", "audits", "reports", "estimates")


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Find public functions in `QUERY_PACKAGES` that take `spark`, then `data_dir` or `location`."""
    queries = {}
    for package in (import_module(f"{__package__}.{name}") for name in QUERY_PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                leading_params = list(inspect.signature(function).parameters)[:2]
                is_public_definition = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public_definition and leading_params in (
                    ["spark", "data_dir"],
                    ["spark", "location"],
                ):
                    queries[name] = function
    return queries
