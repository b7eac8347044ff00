"""Reference SQL that defines the expected result of each query.

The statements live in the ``sql`` directory next to each query's code. They target DuckDB, favour clarity over speed,
and read from views named after the input tables. The tests validate the Spark jobs against them. A directive such as
``-- uses: flights, links as edges`` makes other statements available as CTEs.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_sql_definition(name: str) -> bool:
    """Return whether a query has a SQL definition. Estimates and fitted models do not have one."""
    return name in _SQL_FILES


def load_sql_definition(name: str) -> str:
    """Load the SQL for a query or shared view, with its dependencies inlined."""
    return prepend_view_definitions(_SQL_FILES[name].read_text(encoding="utf-8"))


def prepend_view_definitions(statement: str) -> str:
    """Prepend a CTE for each dependency listed in the statement's ``-- uses:`` directive."""
    uses_match = _USES_PATTERN.search(statement)
    if not uses_match:
        return statement
    dependencies = [entry.split(" as ") for entry in uses_match.group(1).split(", ")]
    ctes = ",\n".join(
        f"{dependency[-1]} AS (\n{load_sql_definition(dependency[0])})"
        for dependency in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})\n"
