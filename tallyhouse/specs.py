"""Reference SQL specifying each query's expected result, written for DuckDB and not optimized.

Each statement lives in a ``sql`` directory next to the code it specifies, and the tests compare
the two. A statement can declare dependencies on others with a ``-- uses: first, second`` line.
"""

import re
from functools import cache
from pathlib import Path

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql_spec(name: str) -> str:
    """Load the statement ``name``, ready to run against views of the input tables."""
    return prepend_dependency_ctes(statements()[name])


def prepend_dependency_ctes(statement: str) -> str:
    """Prepend the transitive dependencies of ``statement`` as common table expressions."""
    dependencies = _resolve_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _resolve_dependencies(statement: str) -> dict[str, str]:
    dependencies = {}
    for directive in _USES_DIRECTIVE_PATTERN.findall(statement):
        for name in directive.split(", "):
            sql = statements()[name]
            dependencies |= {**_resolve_dependencies(sql), name: sql}
    return dependencies


@cache
def statements() -> dict[str, str]:
    """Return the SQL text of every statement, keyed by name."""
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
