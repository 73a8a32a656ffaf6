"""Missing-value helpers. Null and NaN both mean missing, but Spark aggregates skip only nulls."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nanvl


def nan_to_null(value: Column | str) -> Column:
    """Return the value as a double, replacing NaN with null so that aggregates skip it."""
    return nanvl(value, lit(None))


def null_to_nan(value: Column | str) -> Column:
    """Return the value as a double, replacing null with NaN for null-safe joins and hashes."""
    return coalesce(value, lit(math.nan))


def nan_to_null_columns(column_names: Iterable[str]) -> list[Column]:
    """Replace NaN with null in each of the given columns, preserving their names."""
    return [nan_to_null(name).alias(name) for name in column_names]
