"""Plain SQL statements equivalent to some of the reports.

Each ``sql/NAME.sql`` file states, in direct textbook form over the source
tables (registered as views under their table names), what the report
``NAME`` returns.  The tests run them in an independent SQL engine and compare
the rows, which also checks the rewrites the Spark plans make (one-pass
conditional aggregation, sequence expansion instead of a range join, exact
integer rounding).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def equivalent_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
