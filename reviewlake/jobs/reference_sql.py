"""Reference SQL of the jobs, for DuckDB over the same tables.

Each file in ``sql/`` states, in plain SQL, what one job returns; the job itself is
built with DataFrames.  Tests run both and compare.  Queries see the tables as views
named after them, plus the shared layer definitions of ``review_layers.sql``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "review_layers")


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for one job."""
    layers = (SQL_DIR / "review_layers.sql").read_text()
    body = (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")
    return f"WITH\n{layers}\nSELECT * FROM (\n{body}\n)"
