"""Reference SQL (DuckDB dialect) stating what some queries return, for tests.

Each ``sql/<query>.sql`` file runs over the tables registered as views under
their own names and returns the same rows as the Spark query of that name.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every file in ``gradeflow/plans/sql``."""
    folder = resources.files("gradeflow.plans") / "sql"
    return {item.name[:-4]: item.read_text(encoding="utf-8")
            for item in folder.iterdir() if item.name.endswith(".sql")}
