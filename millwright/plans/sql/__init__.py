"""Reference implementations of the jobs in plain DuckDB SQL, for tests; not designed to scale.

Each file contains one query over the raw tables, using the jobs' default settings. A line
``-- uses: a, b`` declares dependencies on other files, whose results become available as CTEs.
"""

from __future__ import annotations

import re
from importlib.resources import files


def _read_query(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    dep_lines = re.findall(r"^-- uses: (.+)$", _read_query(name), re.MULTILINE)
    direct_deps = [dep for line in dep_lines for dep in line.split(", ")]
    return list(
        dict.fromkeys(
            cte for dep in direct_deps for cte in [*_resolve_dependencies(dep), dep]
        )
    )


def build_standalone_sql(name: str) -> str:
    """Build a self-contained statement for ``<name>.sql``, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_read_query(cte)})"
        for cte in [*_resolve_dependencies(name), name]
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
