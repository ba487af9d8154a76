"""Independent DuckDB reference queries over the input tables, used to validate job results."""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_VIEWS_PATH = Path(__file__).with_name("shared_views.sql")


def _get_sql_path(job: Callable) -> Path:
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def has_expected_sql(job: Callable) -> bool:
    return _get_sql_path(job).exists()


def read_job_sql(job: Callable) -> str:
    """Read the SQL file for ``job`` from its module's directory, without the shared views."""
    return _get_sql_path(job).read_text(encoding="utf-8")


def build_expected_sql(job: Callable) -> str:
    """Build the query for the expected output of ``job``, with timestamps as naive UTC."""
    return with_shared_views(read_job_sql(job))


def with_shared_views(query: str) -> str:
    """Wrap ``query`` with the shared views (``messages``, ``sales``, ``records``, etc.)."""
    return (
        f"{_SHARED_VIEWS_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query}\n)"
    )
