"""DuckDB SQL statements of what some reports return, kept beside the reports as ``sql/<report>.sql``.

Each statement runs over the landed tables registered as views under their
table names; tests compare the Spark report with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql_all() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
