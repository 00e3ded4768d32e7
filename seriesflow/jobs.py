"""Discover the built-in jobs and load their equivalent SQL queries."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from seriesflow import plans, streaming

_PACKAGES = (plans, streaming)
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public `(spark, data_dir, ...) -> DataFrame` functions in `plans` and `streaming`, by name."""
    jobs = {}
    for package in _PACKAGES:
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if not name.startswith("_") and _is_job(member, module_info.name):
                    jobs[name] = member
    return jobs


def load_equivalent_sql(name: str) -> str | None:
    """Load the DuckDB SQL that computes a job's result from the input tables, or None if there is none.

    Queries are stored in `sql/` next to the jobs. A `{{other}}` placeholder expands to the query in `other.sql`.
    """
    for package in _PACKAGES:
        sql_file = resources.files(package) / "sql" / f"{name}.sql"
        if sql_file.is_file():
            template = sql_file.read_text(encoding="utf-8")
            return _INCLUDE.sub(
                lambda match: f"(\n{load_equivalent_sql(match[1])})", template
            )
    return None


def _is_job(member: object, module_name: str) -> bool:
    if not inspect.isfunction(member) or member.__module__ != module_name:
        return False
    signature = inspect.signature(member)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_job_params and signature.return_annotation is DataFrame
