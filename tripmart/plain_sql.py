"""Reference SQL, in DuckDB's dialect, that defines the expected result of each query.

The statements live in ``sql`` directories next to the code and give the tests an independent
implementation. A ``-- uses: a, b`` line makes the statements ``a`` and ``b`` available as CTEs.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def statement_files() -> dict[str, Path]:
    """Return the path of each SQL file, keyed by statement name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("**/sql/*.sql"))
    }


def plain_sql(name: str) -> str:
    """Return the named statement with its transitive dependencies included as CTEs."""
    *dependencies, _ = _resolve_dependencies(name)
    if not dependencies:
        return _read_statement(name)
    ctes = ",\n".join(f"{dep} AS (\n{_read_statement(dep)})" for dep in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{_read_statement(name)})"


def _read_statement(name: str) -> str:
    return statement_files()[name].read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    directives = re.findall(r"^-- uses: (.+)$", _read_statement(name), re.MULTILINE)
    direct_deps = [dep for directive in directives for dep in directive.split(", ")]
    return list(
        dict.fromkeys(
            [*(d for dep in direct_deps for d in _resolve_dependencies(dep)), name]
        )
    )
