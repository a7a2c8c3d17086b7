"""Discover the named queries and load their equivalent DuckDB SQL."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from changestream import plans

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each subpackage's ``queries`` module, keyed by name."""
    subpackages = [
        module_info.name
        for module_info in pkgutil.iter_modules(plans.__path__)
        if module_info.ispkg
    ]
    modules = [
        importlib.import_module(f"{plans.__name__}.{subpackage}.queries")
        for subpackage in subpackages
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_sql_statements() -> dict[str, str]:
    """Return a self-contained SQL statement for each query that has a SQL file."""
    paths = {
        name: resources.files(query.__module__.rpartition(".")[0]) / f"{name}.sql"
        for name, query in discover_queries().items()
    }
    return {
        name: _with_shared_views(path.read_text("utf-8"))
        for name, path in paths.items()
        if path.is_file()
    }


def _with_shared_views(statement: str) -> str:
    """Prepend a CTE for each ``shared_sql`` view that the statement references."""
    shared_sql_dir = resources.files(plans) / "shared_sql"
    view_paths = {
        name: shared_sql_dir / f"{name}.sql"
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement)
    }
    ctes = [
        f"{name} AS (\n{_with_shared_views(path.read_text('utf-8'))})"
        for name, path in view_paths.items()
        if path.is_file()
    ]
    if not ctes:
        return statement
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})\n"
