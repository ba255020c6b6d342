"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

They bind the operators and jobs to one warehouse's table names, reporting dates and cut points.
Queries that persist results write to a new store in the shared scratch space. Where a result can be
expressed in SQL, a DuckDB reference query is kept next to the function as ``<function name>.sql``.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

DOMAINS = ("catalog", "profile", "quality", "value", "identity", "features", "streams")
FRAGMENTS_DIR = Path(__file__).parent / "fragments"


def discover_queries() -> dict[str, Callable]:
    """Return the public query functions of all domain packages, keyed by name."""
    modules = [import_module(f"{__name__}.{domain}") for domain in DOMAINS]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(query: Callable) -> str | None:
    """Return a query's equivalent DuckDB SQL over the same table names, or None if it has none."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return _expand_sql_fragments(path) if path.exists() else None


def _expand_sql_fragments(path: Path) -> str:
    """Read a SQL file, recursively replacing each ``${name}`` with the named shared fragment."""
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: _expand_sql_fragments(FRAGMENTS_DIR / f"{match.group(1)}.sql"),
        path.read_text(encoding="utf-8"),
    )
