"""Reference SQL for the queries' expected results, used to test them against DuckDB.

Each package has one ``sql/<name>.sql`` per result. A file can declare dependencies on other files
in a ``-- uses:`` line; these are prepended as common table expressions (CTEs).
"""

from __future__ import annotations

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_spec(name: str) -> bool:
    return name in _FILES


def spec_sql(name: str) -> str:
    """Build a self-contained DuckDB statement over views named after the dataset's tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _with_prerequisites(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _with_prerequisites(name: str) -> dict[str, str]:
    sql = _FILES[name].read_text(encoding="utf-8")
    ctes: dict[str, str] = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, flags=re.MULTILINE):
        for dependency in line.split(", "):
            ctes.update(_with_prerequisites(dependency))
    return {**ctes, name: sql}
