"""Reference implementations of the jobs in plain DuckDB SQL.

The statements define each job's expected output and are not optimised for scale. Tests compare each job against the
SQL file of the same name. Input tables are read as views. `{{name}}` expands to the statement in `name.sql`.
"""

import re
from collections.abc import Container
from importlib.resources import files


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    entries = files(__name__).iterdir()
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in entries
        if entry.name.endswith(".sql")
    )


def render_statement(name: str, views: Container[str] = ()) -> str:
    """Render a statement with its dependencies inlined as subqueries. Names in `views` are read as views instead."""
    if name in views:
        return f"SELECT * FROM {name}"
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{render_statement(match[1], views)})",
        template,
    )
