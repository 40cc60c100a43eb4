"""Reference SQL queries that define each job's expected output.

Most jobs have a query in the adjacent ``sql`` directory, written for clarity rather than
performance. The queries run on DuckDB against the raw tables, so they are independent of the Spark
implementation. The tests compare each job's output with its reference query.
"""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_definitions(files: Iterable[Path] | None = None) -> dict[str, str]:
    """Load queries with their shared CTEs, keyed by file stem. Defaults to all job SQL files."""
    files = _PACKAGE_DIR.rglob("sql/*.sql") if files is None else files
    return {
        f.stem: with_shared_ctes(f.read_text(encoding="utf-8")) for f in sorted(files)
    }


def with_shared_ctes(query: str) -> str:
    """Prepend the CTEs available to all reference queries, such as ``calls`` and ``runs``."""
    ctes = (_PACKAGE_DIR / "shared_terms.sql").read_text(encoding="utf-8")
    return f"{ctes}SELECT * FROM (\n{query})"
