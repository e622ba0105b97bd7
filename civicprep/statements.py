"""DuckDB reference SQL for the queries, used by the tests to validate the Spark results.

Each statement is a ``.sql`` file next to the code it describes. ``@name`` in a file expands to the
contents of ``name.sql``, and ``@name(a, b)`` also substitutes the arguments for ``$1`` and ``$2``.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"@(\w+)(?:\(([^()]*)\))?")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a reference SQL statement exists for the query."""
    return name in _find_sql_files()


def render_statement(name: str, *arguments: str) -> str:
    """Render ``name`` as self-contained SQL that reads from views named after the tables."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    sql = re.sub(r"^--.*\n", "", sql, flags=re.MULTILINE).strip()
    sql = re.sub(r"\$(\d)", lambda match: arguments[int(match[1]) - 1], sql)
    return _INCLUDE_PATTERN.sub(
        lambda match: f"({render_statement(match[1], *(match[2] or '').split(', '))})",
        sql,
    )
