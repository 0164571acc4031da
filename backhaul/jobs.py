"""Discover the jobs that run on a data directory and load their reference SQL."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from backhaul import plans, streaming

Job = Callable[..., DataFrame]

_SHARED_VIEWS = Path(__file__).with_name("shared_views.sql")


def find_jobs() -> dict[str, Job]:
    """Return all public functions with signature ``job(spark, data_dir, ...)``, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module_info.name and _is_job(function):
                    jobs[name] = function
    return jobs


def load_result_sql(job: Job) -> str | None:
    """Load a job's DuckDB reference query, or return None if it has no exact SQL equivalent.

    The query runs on the input tables. It is read from ``JOB.sql`` next to the job's module and
    prefixed with the shared views. Tests verify job results against these unoptimized queries.
    """
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    if not path.exists():
        return None
    return with_shared_views(path.read_text(encoding="utf-8"))


def with_shared_views(query: str) -> str:
    """Make the views in ``shared_views.sql`` available to a DuckDB query."""
    return f"{_SHARED_VIEWS.read_text(encoding='utf-8')}SELECT * FROM (\n{query}\n)"


def _is_job(function: Callable) -> bool:
    parameters = list(inspect.signature(function).parameters)
    return parameters[:2] == ["spark", "data_dir"] and not function.__name__.startswith(
        "_"
    )
