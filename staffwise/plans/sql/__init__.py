"""Plain-SQL statements of what the queries return, for checking them.

Each ``<query>.sql`` file states one query's result over the raw exports
(``employees``, ``engagement``, ``training``, ``recruitment``) in portable SQL,
independent of the Spark plan that computes it; ``clean_tables.sql`` defines the
clean tables (``emp``, ``eng``, ``trn``, ``rec``) they start from. The statements
are written for DuckDB and serve as test oracles over small inputs.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent
PRELUDE = "clean_tables"


def statement(name: str) -> str:
    """The complete SQL statement for query ``name``."""
    prelude = (HERE / f"{PRELUDE}.sql").read_text()
    body = (HERE / f"{name}.sql").read_text().strip()
    return f"WITH\n{prelude}\nSELECT * FROM (\n{body}\n) AS result"


def statements() -> dict[str, str]:
    """Every query with a SQL statement, by name."""
    return {p.stem: statement(p.stem) for p in sorted(HERE.glob("*.sql")) if p.stem != PRELUDE}
