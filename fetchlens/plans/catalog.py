"""Discover the named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from fetchlens.plans import analyses, predictions, report, streams, upkeep

QUERY_MODULES = (report, upkeep, streams, analyses, predictions)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
