"""Ready-to-run queries over a directory of client register tables (see ``sources.tables``).

Each query takes a SparkSession and that directory. Queries that write stores use the application's scratch space; to
persist the output, call the jobs in ``plans`` or ``streaming`` with your own output directory.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linkframe.queries import (
    candidates,
    loading,
    matches,
    resolving,
    reviewing,
    standardizing,
    storing,
    streams,
    training,
    tuning,
    whole_jobs,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    batch_modules = [
        whole_jobs,
        loading,
        standardizing,
        candidates,
        matches,
        tuning,
        reviewing,
        resolving,
        training,
    ]
    return {
        name: function
        for module in [*batch_modules, storing, streams]
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
