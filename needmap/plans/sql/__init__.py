"""Reference implementations of the jobs in DuckDB SQL. The tests compare each job's output with its reference query.

Each file is named after the result it computes and can select from the input tables or from any other file by name.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files


def names() -> list[str]:
    return sorted(_load_sql_files())


def build_query(name: str) -> str:
    """Build a self-contained query with its dependencies inlined as common table expressions."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_load_sql_files()[cte]})"
        for cte in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        table
        for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_sql_files()[name])
        if table in _load_sql_files()
    ]
    return [
        *(
            dep
            for table in dict.fromkeys(direct_deps)
            for dep in _resolve_dependencies(table)
        ),
        name,
    ]


@cache
def _load_sql_files() -> dict[str, str]:
    sql_files = (
        file for file in files(__name__).iterdir() if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }
