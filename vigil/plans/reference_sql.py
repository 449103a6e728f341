"""DuckDB SQL that states independently what several jobs return.

Each ``sql/<job>.sql`` file reads the Parquet tables registered as views
under their own names (``safety_reports``, ``export_files``,
``raw_exports``). The tests run both sides and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict:
    """``{job name: SQL text}`` for every job with a SQL statement of its result."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
