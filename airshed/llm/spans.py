"""Half-open ranges of word positions, as arrays of `struct<start, end>`."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    get,
    lit,
    nvl,
    sort_array,
    struct,
    transform,
)

SPANS_TYPE = "array<struct<start: long, end: long>>"


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in ascending order."""

    def merge_sorted(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        new_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        new_ends = F.filter(
            ends, lambda end, i: nvl(end < get(starts, i + 1), lit(True))
        )
        return arrays_zip(new_starts, new_ends).cast(SPANS_TYPE)

    bounds = struct(
        sort_array(spans["start"]).alias("starts"),
        sort_array(spans["end"]).alias("ends"),
    )
    # Bind the sorted bounds to a lambda argument so they are computed once, not once per span.
    return transform(array(bounds), merge_sorted)[0]


def total_span_length(spans: Column | str) -> Column:
    """Return the number of positions covered by `spans`, which must not overlap."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )
