"""DuckDB SQL reference implementations of the relational jobs, used as an independent cross-check.

Each file contains one query over the source tables, using the job's default parameters. A
`-- uses: a, b` line declares the other files that the query reads as tables.
"""

import re
from importlib import resources

_SQL_FILES = resources.files(__name__)
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def names() -> list[str]:
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_FILES.iterdir()
        if file.name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Build a self-contained query with all its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{query})"
        for cte_name, query in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _load_with_dependencies(name: str) -> dict[str, str]:
    query = (_SQL_FILES / f"{name}.sql").read_text()
    queries = {}
    for dependency_list in _USES_PATTERN.findall(query):
        for dependency in dependency_list.split(", "):
            queries |= _load_with_dependencies(dependency)
    return queries | {name: query}
