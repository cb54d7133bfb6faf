"""Reference implementations of the jobs in DuckDB SQL, over views named after the tables.

The queries favour readability over performance and use the example site's settings. They exist to
validate job results. A file may start with ``-- uses: a, b`` to reference other queries as tables.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def definition_files() -> dict[str, Path]:
    """Return the paths of the library's ``.sql`` files, keyed by file stem."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.parent.rglob("*.sql"))
    }


def load_sql_definition(name: str) -> str:
    """Load the named query as a self-contained statement, with its dependencies included as CTEs."""
    *dependencies, main = _resolve_dependencies(name, {}).items()
    if not dependencies:
        return main[1]
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{statement})"
        for cte_name, statement in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{main[1]})"


def _resolve_dependencies(name: str, statements: dict[str, str]) -> dict[str, str]:
    sql = definition_files()[name].read_text(encoding="utf-8")
    for dependency_names in _USES_PATTERN.findall(sql):
        for dependency in dependency_names.split(", "):
            _resolve_dependencies(dependency, statements)
    statements.setdefault(name, sql)
    return statements
