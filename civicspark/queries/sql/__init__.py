"""Independent DuckDB SQL reference implementations, used by tests to verify query results.

Each file is named after the result it computes, and reads input tables or other files' results
by name. Files under ``steps`` define intermediate results that are not exposed as queries.
``:white_space`` is a placeholder for a string of all Unicode whitespace characters.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_FOLDER = Path(__file__).parent

# The code points that have the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = (
    *range(9, 14),
    32,
    133,
    160,
    5760,
    *range(8192, 8203),
    8232,
    8233,
    8239,
    8287,
    12288,
)


def names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(path.stem for path in _FOLDER.glob("*.sql"))


def statement(name: str) -> str:
    """Build a self-contained SQL statement for the named result, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_files()[cte]})" for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        n
        for n in re.findall(r"\b(?:FROM|JOIN) (\w+)", _load_sql_files()[name])
        if n in _load_sql_files()
    ]
    return list(
        dict.fromkeys(
            [cte for dep in direct_deps for cte in _resolve_dependencies(dep)] + [name]
        )
    )


@cache
def _load_sql_files() -> dict[str, str]:
    whitespace_expr = f"concat({', '.join(f'chr({code_point})' for code_point in _WHITESPACE_CODE_POINTS)})"
    return {
        path.stem: path.read_text(encoding="utf-8").replace(
            ":white_space", whitespace_expr
        )
        for path in _FOLDER.rglob("*.sql")
    }
