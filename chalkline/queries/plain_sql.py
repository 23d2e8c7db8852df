"""Reference implementations of the queries in DuckDB SQL, over views of the input tables.

The statements favour simplicity over scalability so they can verify the Spark plans independently.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"


def has_sql(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load_sql(name: str) -> str:
    """Load the named SQL statement, expanding each `{{other}}` reference into a subquery."""
    template = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", template)
