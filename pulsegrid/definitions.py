"""Reference implementations of the jobs in plain DuckDB SQL.

The queries are stored in ``sql`` directories next to the jobs. They favour obvious correctness,
using joins and windows that would not scale, and the tests validate the Spark jobs against them.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SQL_DIRS = (_PACKAGE_DIR / "plans" / "sql", _PACKAGE_DIR / "streaming" / "sql")
_DEPENDENCY_PREFIX = "-- needs:"


def load_sql_definition(name: str, *extra_dirs: Path) -> str:
    """Build one query over the raw tables, with ``<name>.sql`` and its dependencies as CTEs."""
    sql_dirs = (*_SQL_DIRS, *extra_dirs)
    sql_files = {
        path.stem: path for sql_dir in sql_dirs for path in sql_dir.glob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes:
            return
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_DEPENDENCY_PREFIX):
                for dependency in line.removeprefix(_DEPENDENCY_PREFIX).split():
                    add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
