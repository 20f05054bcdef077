"""DuckDB SQL that states what several queries return, kept beside the query code in ``sql/``.

Each file reads the input tables as views named after them. They restate the
rules independently of the Spark plans and serve as checks of those plans.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
