"""Reference SQL that defines each job's expected output.

Each query is named after its job and stored in the ``sql`` directory next to it. The queries are
written for DuckDB over views named after the input tables; tests compare job output against them.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources


def get_job_sql(job: Callable) -> str | None:
    """Return the reference SQL for a job with its default parameters, or None if it has no SQL equivalent."""
    package = job.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / "sql" / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
