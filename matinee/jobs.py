"""Discover jobs and their SQL statements by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from matinee import plans, streaming


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions in `plans` and `streaming` that take `(spark, data_dir, ...)`."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                parameters = list(inspect.signature(function).parameters)
                if parameters[:2] == ["spark", "data_dir"] and not name.startswith("_"):
                    jobs[name] = function
    return jobs


def sql_statements() -> dict[str, str]:
    """Load the DuckDB statement for each job that can be expressed in plain SQL."""
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }
