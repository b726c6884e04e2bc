"""DuckDB reference SQL for the queries, written independently of the Spark code.

The statements expect one view per table in the data directory. ``{{name}}`` is a placeholder for
the subquery in ``shared/name.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FOLDER = Path(__file__).parent


def load_statements(directory: Path = _SQL_FOLDER) -> dict[str, str]:
    """Return the expanded SQL of each ``.sql`` file in ``directory``, keyed by file stem."""
    return {
        file.stem: expand_subqueries(file.read_text())
        for file in sorted(directory.glob("*.sql"))
    }


def expand_subqueries(statement: str) -> str:
    """Recursively replace ``{{name}}`` placeholders with their shared subqueries."""

    def load_subquery(match: re.Match[str]) -> str:
        return (
            "(\n"
            + expand_subqueries(
                (_SQL_FOLDER / "shared" / f"{match[1]}.sql").read_text()
            )
            + ")"
        )

    return re.sub(r"\{\{(\w+)\}\}", load_subquery, statement)
