"""Predefined jobs that run on a directory of catalogue tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that persist data write to a
new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules compute the same results in plain
DuckDB SQL, as an independent reference implementation for the tests.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

_JOB_MODULES = "sync changes documents quality bulk analysis index search browse streams graph learning".split()


def all_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all jobs, i.e. the public functions of the job modules, keyed by name."""
    return {
        job_name: job
        for module in (
            import_module(f"{__name__}.{module_name}") for module_name in _JOB_MODULES
        )
        for job_name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not job_name.startswith("_")
    }
