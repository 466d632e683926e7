"""Registry of jobs that can be run by name."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

Job = TypeVar("Job", bound=Callable[..., DataFrame])

_JOB_REGISTRY: dict[str, Callable[..., DataFrame]] = {}


def job(function: Job) -> Job:
    """Register a function taking a SparkSession and a data directory under its name, and return it unchanged."""
    _JOB_REGISTRY[function.__name__] = function
    return function


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover all batch and streaming jobs and return them keyed by name, sorted by module."""
    for package in map(
        importlib.import_module, ("cardloom.plans", "cardloom.streaming")
    ):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOB_REGISTRY.items(), key=lambda item: item[1].__module__))
