"""Look up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.queries import (
    consumption,
    dashboards,
    estimates,
    facilities,
    load_steps,
    loads,
    network,
    quality,
    reporting,
    responses,
    stock,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

_TOPIC_MODULES = (
    responses,
    loads,
    load_steps,
    upkeep,
    facilities,
    dashboards,
    quality,
    reporting,
    stock,
    consumption,
    network,
    estimates,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the topic modules, keyed by name."""
    return {
        name: member
        for module in _TOPIC_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }


def get_query_sql(query: Query) -> str | None:
    """Return the reference SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
