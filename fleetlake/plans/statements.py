"""SQL statements that state what some jobs return, for checking them with another engine.

Each ``sql/NAME.sql`` file is a query over the catalogue tables registered as views under
their own names, and computes the same result as the job ``NAME``.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def statement_sql(name: str) -> str:
    """The SQL stating the result of job ``name``."""
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def statement_names() -> list[str]:
    """Names of the jobs that have a SQL statement."""
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
