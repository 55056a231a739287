"""Job discovery for the CLI and schedulers."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import walk_packages

from pyspark.sql import DataFrame

from stewardry import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``(spark, data_dir, ...)`` functions in plans and streaming by name, excluding ``read_*``."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                has_job_signature = list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "data_dir"]
                if (
                    has_job_signature
                    and function.__module__ == module_info.name
                    and not name.startswith(("_", "read_"))
                ):
                    jobs[name] = function
    return dict(sorted(jobs.items()))
