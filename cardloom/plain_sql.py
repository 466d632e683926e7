"""Load the ``.sql`` files next to the jobs, each a reference implementation of a job in DuckDB SQL.

The queries are written for clarity and small data, as an independent check of the Spark code. A file can declare
dependencies on other files with a ``-- uses: NAME, NAME`` line.
"""

from __future__ import annotations

import re
from pathlib import Path


def sql_files() -> dict[str, Path]:
    """Return the paths of all SQL files, keyed by query name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_sql(name: str) -> str:
    """Return a self-contained query over the input tables, with its dependencies inlined as CTEs."""
    paths, ctes = sql_files(), {}

    def add_cte(cte_name: str) -> None:
        sql = paths[cte_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql.strip())

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
