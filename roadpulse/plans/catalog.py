"""Discover the predefined queries and load their reference SQL."""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module, resources
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession

from roadpulse import plans

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of every subpackage's ``queries`` module, keyed by name."""
    packages = [
        entry.name for entry in pkgutil.iter_modules(plans.__path__) if entry.ispkg
    ]
    modules = [
        import_module(f"{plans.__name__}.{package}.queries") for package in packages
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_query_sql(query: Query) -> str | None:
    """Return the reference DuckDB SQL for ``query``, or ``None`` if it has no SQL equivalent.

    A ``{{name}}`` placeholder in a SQL file expands to the subquery in ``shared_sql/name.sql``.
    """
    package = inspect.getmodule(query).__package__
    if not package:
        return None
    file = resources.files(package) / f"{query.__name__}.sql"
    return read_sql(file) if file.is_file() else None


def read_sql(file: Traversable) -> str:
    """Read the SQL in ``file``, recursively expanding shared subquery placeholders."""

    def expand_placeholder(match: re.Match) -> str:
        shared_file = resources.files(plans) / "shared_sql" / f"{match[1]}.sql"
        return f"(\n{read_sql(shared_file)})"

    return re.sub(
        r"\{\{(\w+)\}\}", expand_placeholder, file.read_text(encoding="utf-8")
    )
