"""Row positions and running totals without a window over a whole table or group.

Rows are split by sort key into range buckets of similar size. Each bucket is summed separately,
and a table of at most one row per bucket supplies the offset from earlier buckets. The bucket
bounds are literals in the plan, so recomputing a partition is deterministic. They only affect
load balancing, never the result.
"""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    get,
    lit,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    zeroifnull,
)

from airshed.functions.literals import array_literal

# Inputs known to have at most this many rows are sorted without bucketing.
SMALL_INPUT_ROWS = 10_000
ROWS_PER_BUCKET = 2_000_000
MAX_BUCKETS = 50_000
_BUCKETS_PER_CORE = 6
_PROBES_PER_BUCKET = 10
_BUCKET = "_bucket"


def with_position(
    rows: DataFrame,
    order: Sequence[str],
    by: Sequence[str] = (),
    name: str = "position",
    n_rows: int | None = None,
) -> DataFrame:
    """Number the rows of each `by` group from 0 in ascending `order`, which must be unique."""
    return with_prefix_sum(rows, lit(1), order, by, name, n_rows)


def with_prefix_sum(
    rows: DataFrame,
    weight: Column,
    order: Sequence[str],
    by: Sequence[str] = (),
    name: str = "before",
    n_rows: int | None = None,
) -> DataFrame:
    """Add the exclusive prefix sum of `weight` within each `by` group.

    `weight` must be an integer, and `by` must have no nulls. `n_rows` is the row count or a close
    upper bound; passing it avoids a count job.
    """
    n_rows = rows.count() if n_rows is None else n_rows
    if n_rows <= SMALL_INPUT_ROWS:
        return rows.withColumn(name, _prefix_sum(weight, by, order))

    bucketed = with_range_bucket(rows, [*by, *order], n_rows, _BUCKET)
    partition_keys = [*by, _BUCKET]
    totals = bucketed.groupBy(*partition_keys).agg(F.sum(weight).alias("_weight"))
    prefix_sum = zeroifnull("_carried") + _prefix_sum(weight, partition_keys, order)
    return _with_bucket_offset(bucketed, totals, by).select(
        *rows.columns, prefix_sum.alias(name)
    )


def with_range_bucket(
    rows: DataFrame, key: Sequence[str], n_rows: int, name: str
) -> DataFrame:
    """Add a bucket id that increases with `key` and splits the rows into similarly sized ranges."""
    if n_rows <= SMALL_INPUT_ROWS:
        return rows.withColumn(name, lit(0))
    keyed = rows.withColumn("_key", struct(*key) if len(key) > 1 else col(key[0]))
    bounds = _sample_range_bounds(keyed.select("_key"), n_rows)
    return with_bucket(keyed, "_key", [bounds], lit(0), name).drop("_key")


def _with_bucket_offset(
    bucketed: DataFrame, totals: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add the group's total weight in earlier buckets, using at most `MAX_BUCKETS` offsets."""
    if not by:
        weights = dict(totals.collect())
        offsets = accumulate(
            (weights.get(b, 0) for b in range(max(weights, default=0))), initial=0
        )
        return bucketed.withColumn(
            "_carried", get(array_literal(list(offsets), "long"), _BUCKET)
        )
    # Only the first group of a bucket can have rows in earlier buckets.
    offsets_df = totals.withColumn(
        "_carried", _prefix_sum(col("_weight"), by, [_BUCKET])
    )
    return bucketed.join(
        broadcast(offsets_df.filter("_carried != 0")), [*by, _BUCKET], "left"
    )


def _prefix_sum(weight: Column, by: Sequence[str], order: Sequence[str]) -> Column:
    window = (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(weight).over(window), lit(0))


def _sample_range_bounds(keys: DataFrame, n_rows: int) -> list:
    """Estimate bounds for similarly sized range buckets by sampling a few keys per bucket."""
    spark = keys.sparkSession
    min_buckets = _BUCKETS_PER_CORE * spark.sparkContext.defaultParallelism
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = min(
        max(min_buckets, shuffle_partitions, n_rows // ROWS_PER_BUCKET), MAX_BUCKETS
    )
    sample = keys.sample(min(1.0, n_buckets * _PROBES_PER_BUCKET / n_rows), seed=0)
    sorted_keys = sort_array(collect_set(keys.columns[0]))
    bounds = F.filter(
        sorted_keys, lambda _, index: (index + 1) % _PROBES_PER_BUCKET == 0
    )
    return json.loads(sample.agg(to_json(bounds)).first()[0])[: MAX_BUCKETS - 1]


def with_bucket(
    rows: DataFrame,
    key: str,
    bounds: Sequence[Sequence],
    bounds_index: Column,
    name: str,
) -> DataFrame:
    """Add a bucket id: the number of values <= `key` in the ascending `bounds[bounds_index]`.

    Uses a binary search with one projection per step, which Spark compiles into a single function.
    """
    key_type = rows.schema[key].dataType.simpleString()
    n_steps = max(map(len, bounds)).bit_length()
    padded = [
        bound
        for edges in bounds
        for bound in [*edges, *[None] * (2**n_steps - len(edges))]
    ]
    rows = rows.withColumn(name, bounds_index)
    for step in reversed(range(n_steps)):
        midpoints = array_literal(padded[2**step - 1 :: 2 ** (step + 1)], key_type)
        in_upper_half = when(get(midpoints, name) <= col(key), 1).otherwise(0)
        rows = rows.withColumn(name, 2 * col(name) + in_upper_half)
    return rows.withColumn(name, col(name) - bounds_index * 2**n_steps)


def row_at(
    rows: DataFrame, order: Sequence[str], position: int, n_rows: int
) -> DataFrame:
    """Return the row at the zero-based `position` in ascending `order`."""
    if n_rows <= SMALL_INPUT_ROWS:
        return rows.orderBy(*order).offset(position).limit(1)
    indexed = with_position(rows, order, name="_position", n_rows=n_rows)
    return indexed.filter(col("_position") == position).drop("_position")


def rank_by(*order: Column | str, within: Sequence[str] = ()) -> Column:
    """Rank rows from 1. Intended for reports or groups whose size doesn't grow with the data."""
    return row_number().over(Window.partitionBy(*within).orderBy(*order))
