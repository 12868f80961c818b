"""DuckDB reference SQL for the jobs whose result SQL can state exactly.

Each ``plans/sql/<job>.sql`` file is written against the input tables registered as
views under their own names. Files that work on the order funnel continue the
shared ``WITH`` clause of ``_funnel_prefix.sql`` (canonical statuses, event order,
anchor, milestones and stage rows, built from aggregations and joins rather than
windows, as an independent formulation); files on uploads continue
``_upload_rows.sql``, an independent parser of the upload lines. The test suite runs each file and
compares the rows with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"
PREFIX = "_funnel_prefix.sql"
UPLOADS = "_upload_rows.sql"


def sql_for(name: str) -> str:
    body = (SQL_DIR / f"{name}.sql").read_text()
    if body.startswith("-- standalone"):
        return body
    if body.startswith("-- uploads"):
        lines = [ln for ln in body.splitlines() if not ln.startswith("--")]
        return (SQL_DIR / UPLOADS).read_text() + "\n" + "\n".join(lines) + "\n"
    lines = [ln for ln in body.splitlines() if not ln.startswith("--")]
    return (SQL_DIR / PREFIX).read_text() + "\n" + "\n".join(lines) + "\n"


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.name.startswith("_"))


def all_sql() -> dict[str, str]:
    return {n: sql_for(n) for n in names()}
