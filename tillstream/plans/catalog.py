"""Catalog of all jobs by area and name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

AREAS = (
    "application",
    "ingest",
    "totals",
    "dashboard",
    "count_logs",
    "archive",
    "details",
    "audits",
    "reports",
    "customers",
    "predictions",
)


def get_area_jobs(area: str) -> dict[str, Job]:
    """Return the public functions defined in ``tillstream.plans.<area>.jobs``, keyed by name."""
    module = import_module(f"{__package__}.{area}.jobs")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_jobs() -> dict[str, Job]:
    return {name: job for area in AREAS for name, job in get_area_jobs(area).items()}
