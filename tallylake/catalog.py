"""Registry of named queries, for the CLI and for notebooks."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallylake.fraud import queries as fraud
from tallylake.learning import queries as learning
from tallylake.plans import queries as plans
from tallylake.quality import queries as quality
from tallylake.reports import queries as reports
from tallylake.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    return {
        name: member
        for module in (plans, quality, reports, fraud, streaming, learning)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
