"""DuckDB SQL reference implementations of the named queries, used by tests to verify results.

Each file contains one SELECT, is named for what it computes, and favours clarity over performance.
A `$name` placeholder expands to the SELECT in another file, whose inputs can be overridden by an
enclosing WITH clause. The session time zone must be UTC.

A file shares a query's name only if it returns exactly the same rows. If a query generates a
snapshot ID, its SQL file has a different name and uses `xxxxxx` as the ID suffix.
"""

import re
from importlib.resources import files


def get_statement(name: str) -> str:
    """Load the named SQL statement and recursively expand its `$name` placeholders."""
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$([a-z_]+)", lambda match: f"(\n{get_statement(match[1])})", sql)


def get_statements() -> dict[str, str]:
    """Return all expanded SQL statements, keyed by name."""
    paths = sorted(
        path.name for path in files(__name__).iterdir() if path.name.endswith(".sql")
    )
    return {
        name: get_statement(name)
        for name in (path.removesuffix(".sql") for path in paths)
    }
