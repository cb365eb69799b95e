"""Look up queries by name and build their equivalent SQL."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.queries import (
    audits,
    billing,
    charges,
    files,
    learning,
    people,
    reports,
    steps,
    streams,
)

QueryFunction = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    billing,
    files,
    charges,
    people,
    audits,
    reports,
    streams,
    learning,
    steps,
)
_SQL_DIR = resources.files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_all_queries() -> dict[str, QueryFunction]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    """Return whether the query ``name`` has an equivalent SQL file."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def build_sql(name: str) -> str:
    """Build a DuckDB statement over the input tables that is equivalent to the query ``name``.

    Each file in ``sql/`` contains one SELECT. A ``-- uses:`` line lists its dependencies in
    ``sql/`` or ``sql/parts/``, which are prepended as common table expressions (CTEs).
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql_dir = _SQL_DIR if has_sql(cte_name) else _SQL_DIR / "parts"
        sql = (sql_dir / f"{cte_name}.sql").read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
