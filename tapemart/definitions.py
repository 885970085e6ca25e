"""Reference DuckDB SQL that defines the expected result of each query.

Each package keeps these statements in its ``sql`` folder, one file per result. They favor clarity
over performance, and the tests compare the Spark output against them. A statement references the
five input tables by name and other statements by file name. A ``$name`` placeholder inlines that
statement as a subquery instead, so its input table names resolve in the enclosing scope.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_PLACEHOLDER_PATTERN = re.compile(r"\$(\w+)")


@cache
def _load_statements() -> dict[str, str]:
    return {
        file.stem: file.read_text(encoding="utf-8")
        for file in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _add_with_dependencies(name: str, ctes: dict[str, str]) -> None:
    statement = _load_statements()[name]
    for table in _TABLE_NAME_PATTERN.findall(statement):
        if table in _load_statements() and table not in ctes:
            _add_with_dependencies(table, ctes)
    ctes[name] = _PLACEHOLDER_PATTERN.sub(
        lambda match: f"({definition(match[1])})", statement
    )


def is_defined(name: str) -> bool:
    """Return whether a SQL statement with this name exists. Estimates and trained models have none."""
    return name in _load_statements()


def definition(name: str) -> str:
    """Build a self-contained DuckDB query that computes the named result from the input tables."""
    ctes: dict[str, str] = {}
    _add_with_dependencies(name, ctes)
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{statement})"
        for cte_name, statement in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
