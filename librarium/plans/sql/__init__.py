"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<name>.sql`` file is a query over the catalogue tables registered as
views under their own names.  The test suite runs them next to the Spark jobs
and compares the rows.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load_sql(name: str) -> str:
    """The reference SQL of the job ``name``."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
