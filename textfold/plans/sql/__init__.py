"""Reference SQL for DuckDB, one file per query, over views named after the tables.

Each file states independently what its query returns; the test suite runs it
against the same Parquet tables and compares with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The SQL text of ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
