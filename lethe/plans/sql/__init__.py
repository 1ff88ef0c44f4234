"""SQL statements of what some jobs return, one ``<job>.sql`` file per job, written for DuckDB
over the landing feeds registered as views under their feed names. The tests compare each
job with its statement."""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
