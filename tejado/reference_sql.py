"""DuckDB statements that state what some queries return, kept beside their operators.

Each ``<name>.sql`` file in ``tejado/operators`` reads the stored tables as
views of the same names.  Tests run them on DuckDB and compare the result
with the Spark query.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "operators"


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
