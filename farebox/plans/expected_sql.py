"""SQL stating the expected result of every job whose result can be stated exactly.

Each ``sql/<job>.sql`` file states, in plain SQL over the raw tables
(``yellow_trips``, ``green_trips``, ``taxi_zones``), what the job of that name
returns.  The tests run it on DuckDB and compare it with the Spark job.  The
shared definitions of clean and enriched trips live in ``sql/_base.sql``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def expected_names() -> list[str]:
    """Names of the jobs that have expected-result SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def expected_sql(name: str) -> str:
    """The complete expected-result query for job ``name``."""
    base = (SQL_DIR / "_base.sql").read_text()
    body = (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")
    return f"WITH {base}\nSELECT * FROM (\n{body}\n) AS result"
