"""DuckDB reference SQL for cross-checking query results on small tables.

`NAME.sql` is stored next to the implementation of query NAME. Subqueries shared by several
statements are stored as `NAME.view.sql` and prepended as common table expressions (CTEs).
"""

import re
from functools import cache
from pathlib import Path

_VIEW_SUFFIX = ".view"


@cache
def _load_sql_files() -> dict[str, str]:
    files = sorted(Path(__file__).parent.rglob("*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def list_statement_names() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    return sorted(name for name in _load_sql_files() if not name.endswith(_VIEW_SUFFIX))


def get_statement(name: str) -> str:
    """Return a query's self-contained SQL, which reads views named after the landed tables."""
    return prepend_views(_load_sql_files()[name])


def prepend_views(sql: str) -> str:
    """Prepend the shared views that `sql` references as CTEs, in dependency order."""
    views: dict[str, str] = {}

    def collect_views(statement: str) -> None:
        for table_name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", statement):
            view_sql = _load_sql_files().get(table_name + _VIEW_SUFFIX)
            if view_sql and table_name not in views:
                collect_views(view_sql)
                views[table_name] = view_sql

    collect_views(sql)
    if not views:
        return sql
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{view_sql})" for name, view_sql in views.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"
