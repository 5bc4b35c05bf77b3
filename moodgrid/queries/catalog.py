"""Registry of predefined queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from moodgrid.queries import (
    extraction,
    features,
    market,
    models,
    quality,
    signals,
    stages,
    storage,
    streams,
)

AREAS = (
    extraction,
    features,
    storage,
    quality,
    signals,
    market,
    streams,
    models,
    stages,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in AREAS
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def describe_queries() -> str:
    """Return one line per query with its name and docstring."""
    width = max(map(len, QUERIES))
    return "\n".join(
        f"  {name:{width}}  {query.__doc__}" for name, query in QUERIES.items()
    )
