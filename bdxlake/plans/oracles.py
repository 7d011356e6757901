"""Reference SQL (DuckDB dialect) for the queries whose result can be stated exactly.

Each file in `sql/` is named for the query it states and reads the input
tables as views under their own names. Tests compare the Spark jobs with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

ORACLES: dict[str, str] = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
