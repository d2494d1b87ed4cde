"""Reference SQL defining the expected query results, written for DuckDB over views of the raw tables."""

import inspect
from collections.abc import Callable
from pathlib import Path

_DEFINITIONS_PATH = Path(__file__).with_name("definitions.sql")


def get_statement_path(query: Callable) -> Path:
    """Return the path of a query's SQL file: ``<query name>.sql`` next to its module. The file may not exist."""
    return Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")


def with_definitions(select_sql: str) -> str:
    """Prepend the shared definitions to a SELECT to form a complete SQL statement."""
    return f"{_DEFINITIONS_PATH.read_text(encoding='utf-8')}\nSELECT * FROM (\n{select_sql}\n)"


def load_statement(query: Callable) -> str:
    """Load a query's SQL statement, including the shared definitions."""
    return with_definitions(get_statement_path(query).read_text(encoding="utf-8"))
