"""Registry of all queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from forgelens.queries import (
    activity,
    archives,
    estimates,
    gold,
    governance,
    models,
    network,
    panels,
    quality,
    silver,
    streams,
)

_JOB_MODULES = (archives, silver, gold, governance, streams)
_QUERY_MODULES = (*_JOB_MODULES, panels, quality, activity, network, estimates, models)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
