"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``.sql`` file is named for what it computes and reads the tables as views
of the same names.  The test suite runs them in DuckDB and compares with the
Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    """Text of ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """Every available query name."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
