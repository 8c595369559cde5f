"""Reference SQL statements that compute each job's expected output in DuckDB.

The statements live in the ``sql`` directories next to the jobs and query views named after the input tables. They
favour clarity over speed and share no code with the jobs, so they provide an independent check on small datasets.
"""

import re
from importlib.resources import files

_SQL_FOLDERS = ("plans/sql", "streaming/sql")


def list_statement_names() -> set[str]:
    """Return the names of all SQL statements, including both per-job queries and shared fragments."""
    return {
        file.name.removesuffix(".sql")
        for folder in _SQL_FOLDERS
        for file in (files(__package__) / folder).iterdir()
    }


def load_statement(name: str) -> str:
    """Load a SQL statement, recursively inlining each ``$other`` reference as a subquery."""
    for folder in _SQL_FOLDERS:
        file = files(__package__) / folder / f"{name}.sql"
        if file.is_file():
            return re.sub(
                r"\$([a-z_]+)",
                lambda match: f"(\n{load_statement(match[1])})",
                file.read_text("utf-8"),
            )
    raise KeyError(f"There is no statement {name}")
