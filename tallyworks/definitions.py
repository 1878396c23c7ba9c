"""Reference SQL definitions of the queries, in DuckDB's dialect.

A ``.sql`` file next to a query defines its expected result, ignoring scalability, and the tests
compare the two. A ``{{name}}`` placeholder expands to the contents of ``name.sql``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether ``name`` has a SQL definition; approximations and trained models do not."""
    return name in _files()


def get_sql_definition(name: str) -> str:
    """Return the SQL statement for ``name`` with all placeholders expanded recursively."""
    template = _files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"\n{get_sql_definition(match[1])}", template
    )
