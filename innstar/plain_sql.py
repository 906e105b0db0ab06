"""Reference implementations of the built-in queries in DuckDB SQL.

Each statement is stored under its query's name in the ``sql`` folder of the query's package, and
references the source tables by name. The statements favor readability over performance, and the
tests compare the Spark results against them.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def plain_sql(query: Callable) -> str | None:
    """Return the reference SQL for a query function, or None if it has no SQL equivalent."""
    sql_file = (
        files(query.__module__.rpartition(".")[0]) / "sql" / f"{query.__name__}.sql"
    )
    return (
        with_shared_views(sql_file.read_text("utf-8")) if sql_file.is_file() else None
    )


def with_shared_views(statement: str) -> str:
    """Prepend the shared definitions of valid rows, versions and loaded facts to a statement."""
    shared_views = (files("innstar") / "sql" / "shared_views.sql").read_text("utf-8")
    return f"{shared_views}\nSELECT * FROM (\n{statement}\n)"
