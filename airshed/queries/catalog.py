"""Registry of queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from airshed.queries import (
    correlations,
    duplicates,
    exchange,
    ingest,
    merging,
    modelling,
    patterns,
    preparation,
    profiles,
    streams,
)

_MODULES = (
    ingest,
    exchange,
    merging,
    profiles,
    patterns,
    correlations,
    duplicates,
    preparation,
    modelling,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
