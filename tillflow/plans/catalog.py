"""Finds the ready-made queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillflow.plans import (
    affinity,
    application,
    audits,
    behaviour,
    dashboard,
    estimates,
    events,
    lifecycle,
    maintenance,
    metrics,
    models,
    products,
    sales,
    stream_carts,
    stream_metrics,
    stream_records,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    events,
    metrics,
    application,
    dashboard,
    stream_metrics,
    stream_carts,
    stream_records,
    maintenance,
    lifecycle,
    audits,
    sales,
    products,
    behaviour,
    affinity,
    estimates,
    models,
)


def discover_queries() -> dict[str, Query]:
    """The public functions of all areas."""
    return {
        name: member
        for area in QUERY_MODULES
        for name, member in vars(area).items()
        if inspect.isfunction(member)
        and member.__module__ == area.__name__
        and name[0] != "_"
    }


def get_reference_sql(query: Query) -> str | None:
    """The SQL that states a query's result, if it has any."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


def get_option_types(query: Query) -> dict[str, type]:
    """The types of a query's parameters beyond the session and the data folder."""
    parameters = list(inspect.signature(query).parameters.values())[2:]
    return {parameter.name: parameter.annotation for parameter in parameters}
