"""Reference SQL for the jobs whose result SQL can state exactly.

Each ``.sql`` file sits beside the code of its job (``plans/sql`` for the
business questions, ``operators/sql`` for profiling, staging and loading) and
is named after the job. The SQL is written for DuckDB over the same stored
tables, registered as views under their names, and serves as an independent
check of the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent.parent
SQL_FOLDERS = (_ROOT / "plans" / "sql", _ROOT / "operators" / "sql")


def reference_names() -> list[str]:
    return sorted(p.stem for folder in SQL_FOLDERS for p in folder.glob("*.sql"))


def reference_sql(name: str) -> str | None:
    for folder in SQL_FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    return None
