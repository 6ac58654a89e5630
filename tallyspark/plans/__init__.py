"""Predefined queries, each taking a SparkSession and the directory containing the input tables.

Queries that write output use a new directory under the cluster's checkpoint directory.
To persist state across runs, call the corresponding job in `tallyspark.jobs` with your own path.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "verification",
    "checks",
    "api",
    "drops",
    "warehouse",
    "disputes",
    "billing",
    "estimates",
    "streams",
)


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries (the public functions of the topic modules), keyed by name."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
