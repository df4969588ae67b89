"""Reference DuckDB SQL for each job with deterministic output, written for clarity rather than scale.

A job's query is in ``sql/<job>.sql`` next to its module and may use the shared CTEs in ``plans/sql/terms.sql``.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def spec_sql(job: Callable[..., object]) -> str | None:
    """Return a job's query over views named after the input tables, or None if its output is not deterministic."""
    query = get_job_sql(job)
    return query and prepend_shared_ctes(query)


def get_job_sql(job: Callable[..., object]) -> str | None:
    """Return a job's query without the shared CTEs."""
    package = job.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_path = files(package) / "sql" / f"{job.__name__}.sql"
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None


def prepend_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to make a query self-contained."""
    shared_ctes = (files("aerotally.plans") / "sql" / "terms.sql").read_text(
        encoding="utf-8"
    )
    return f"{shared_ctes}SELECT * FROM (\n{query}\n)"
