"""DuckDB reference queries that define each job's expected output for a dataset. Tests compare jobs against them.

Each query is stored in `sql/<name>.sql` next to the job's code and can use another as a table via `${name}`.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_REFERENCE_PATTERN = re.compile(r"\$\{(\w+)\}")


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def names() -> set[str]:
    """Return the names of all reference queries."""
    return set(_load_sql_files())


def _resolve_dependencies(name: str) -> dict[str, list[str]]:
    """Map a query and each of its transitive dependencies to their direct dependencies."""
    graph = {name: sorted(set(_REFERENCE_PATTERN.findall(_load_sql_files()[name])))}
    for dependency in graph[name]:
        graph |= _resolve_dependencies(dependency)
    return graph


def build_sql(name: str) -> str:
    """Build a single SQL statement for a reference query, with its dependencies as CTEs."""
    cte_names = TopologicalSorter(_resolve_dependencies(name)).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_REFERENCE_PATTERN.sub(lambda match: match[1], _load_sql_files()[cte_name])})"
        for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
