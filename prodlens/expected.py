"""DuckDB reference SQL: an independent statement of what each query returns.

Each ``<query>.duckdb.sql`` file sits beside the code of its query and may use the shared
relations of ``operators/base_relations.duckdb.sql`` (clean_events, user_features, funnel_rows,
...). ``compose`` prefixes those relations, so every composed text runs on its own over views
named app_users, app_events and initiatives.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE_DIR = Path(__file__).resolve().parent
SUFFIX = ".duckdb.sql"
BASE_FILE = PACKAGE_DIR / "operators" / f"base_relations{SUFFIX}"


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def compose(text: str) -> str:
    """A complete DuckDB query: the shared relations followed by the query's own SQL."""
    base = _strip_comments(BASE_FILE.read_text())
    body = _strip_comments(text)
    if body[:4].upper() == "WITH":
        return f"{base},\n{body[4:].lstrip()}"
    return f"{base}\n{body}"


def sql_files(folder: Path) -> dict[str, Path]:
    """Query name -> reference SQL file under ``folder``."""
    return {p.name[: -len(SUFFIX)]: p for p in sorted(folder.rglob(f"*{SUFFIX}")) if p != BASE_FILE}


def reference_sql(folder: Path = PACKAGE_DIR) -> dict[str, str]:
    """Composed reference SQL of every query that has one."""
    return {name: compose(path.read_text()) for name, path in sql_files(folder).items()}
