"""Encode small constant lists as single literals, which are cheap to build and index."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, get, lit

_SQL_TYPES = {str: "string", int: "int", float: "double"}


def array_literal(items: Sequence, element_type: str | None = None) -> Column:
    """Build an array of JSON-serializable `items`. String and numeric types are inferred."""
    element_type = element_type or _SQL_TYPES[type(items[0])]
    return from_json(lit(json.dumps(list(items))), f"array<{element_type}>")


def item_at(items: Sequence, index: Column | str) -> Column:
    """Look up the item at each row's zero-based `index`."""
    return get(array_literal(items), index)
