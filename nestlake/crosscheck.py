"""Independent DuckDB reference queries for validating job results.

Each ``.sql`` file is stored next to the job it validates and reads the raw tables as views.
A ``-- uses: a, b`` directive includes other SQL files as CTEs with those names.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_sql(name: str) -> str:
    """Load ``name``.sql as a single statement, with its transitive dependencies prepended as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes:
            return
        (path,) = _PACKAGE_DIR.glob(f"*/{cte_name}.sql")
        sql = path.read_text(encoding="utf-8")
        for dependency in re.findall(
            r"\w+", "".join(re.findall(r"^-- uses:(.*)", sql, re.MULTILINE))
        ):
            add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )


def has_sql(name: str) -> bool:
    return any(_PACKAGE_DIR.glob(f"*/{name}.sql"))
