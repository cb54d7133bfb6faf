"""Job registry used by the CLI and schedulers to look up jobs by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from fleetlens import plans


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every ``jobs`` module, keyed by name and ordered by package."""
    packages = [
        module_info.name
        for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
        if module_info.ispkg
    ]
    modules = [
        importlib.import_module(f"{package}.jobs")
        for package in (*packages, "fleetlens.streaming")
    ]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
