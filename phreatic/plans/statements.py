"""Load the DuckDB reference queries used to verify the results of the Spark jobs.

Each query is stored next to its job as ``<name>.sql`` and references the input tables by name. It can
depend on other queries, which it declares in a ``-- uses: first, second`` line.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent.parent


def load_query(name: str) -> str:
    """Load the query ``name`` with its dependencies inlined."""
    return inline_dependencies(_read_sql(name))


def inline_dependencies(query: str) -> str:
    """Prepend all dependencies of ``query`` as common table expressions (CTEs)."""
    ctes = ",\n".join(
        f"{name} AS (\n{_read_sql(name)})" for name in _resolve_dependencies(query)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def _read_sql(name: str) -> str:
    (path,) = _PACKAGE_DIR.rglob(f"{name}.sql")
    return path.read_text(encoding="utf-8")


def _resolve_dependencies(query: str) -> list[str]:
    """Return the direct and transitive dependencies of ``query`` in topological order."""
    direct_deps = [
        name
        for line in re.findall(r"^-- uses: (.+)$", query, re.MULTILINE)
        for name in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_resolve_dependencies(_read_sql(name)), name)
        )
    )
