"""Job discovery for the command-line interface."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from popatlas import plans, streaming


def discover_jobs() -> dict[str, Callable]:
    """Return all jobs in the ``plans`` and ``streaming`` packages, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= find_module_jobs(importlib.import_module(module_info.name))
    return jobs


def find_module_jobs(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in a module whose required parameters are exactly ``spark, source``."""
    jobs = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        parameters = inspect.signature(function).parameters.values()
        required = [
            parameter.name
            for parameter in parameters
            if parameter.default is parameter.empty
        ]
        if (
            required == ["spark", "source"]
            and function.__module__ == module.__name__
            and not name.startswith("_")
        ):
            jobs[name] = function
    return jobs
