"""Discover the policy jobs and index them by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("ingest", "checks", "curation", "reports", "live", "models")


def discover_jobs() -> dict[str, Job]:
    """Find public functions in the job packages whose first parameters are ``spark, data_dir``."""
    jobs = {}
    for package_name in _JOB_PACKAGES:
        package = importlib.import_module(f"{__package__}.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if _is_job(member) and member.__module__ == module_info.name:
                    jobs[name] = member
    return jobs


def get_job_summary(job: Job) -> str:
    """Return the first line of the job's docstring as plain text."""
    return inspect.getdoc(job).splitlines()[0].replace("``", "")


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
