"""Join, union and repartitioning helpers that handle data skew."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    call_function,
    col,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from airshed.workspace import Sized

BROADCAST_BYTES = 64 * 2**20
# Approximate row count at which a join key is salted. Affects load balancing only, not results.
HOT_KEY_ROWS = 5_000
# Target on-disk bytes per task for compute-heavy stages.
HEAVY_TASK_BYTES = 4 * 2**20
# Target on-disk bytes per sort task. The rows take ten to twenty times as much in memory.
SORTING_TASK_BYTES = 24 * 2**20
KEY_HASH = "_key_hash"

_PROBES_PER_HOT_KEY = 10
_MIN_SALTS = 32
# Hot keys are tracked by hash slot, which bounds the lookup size however many there are.
# Other keys that hash to a hot slot are salted too.
_N_SLOTS = 2**20
_COPIES_PER_STEP = 10_000
_MAX_TASKS = 2**20


def join_lookup(
    rows: DataFrame, lookup: Sized, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` with a smaller lookup table, such as one with a row per city.

    The lookup is broadcast if its measured size allows; otherwise this uses `join_skewed`.
    """
    if lookup.n_bytes <= BROADCAST_BYTES or rows.isStreaming:
        return rows.join(broadcast_if_small(lookup), list(on), how)
    return join_skewed(rows, lookup.rows, on, how)


def broadcast_if_small(table: Sized) -> DataFrame:
    """Return the table, with a broadcast hint if its measured size is within the threshold."""
    return broadcast(table.rows) if table.n_bytes <= BROADCAST_BYTES else table.rows


def join_skewed(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join where the left side may be skewed.

    Hot keys are salted on the left and replicated for each salt on the right.
    """
    hot_slots = _detect_hot_slots([left], on)
    if hot_slots is None:
        return left.join(right, list(on), how)
    is_hot = isnotnull("_spread_side")
    n_salts = _n_salts(left)

    def add_salt(rows: DataFrame, salt: Column) -> DataFrame:
        flagged = _with_spread_side(rows, left, on, hot_slots)
        return flagged.select(*_all_columns(rows), salt.alias("_salt"))

    salted_left = add_salt(
        left, when(is_hot, pmod(_row_hash(left), n_salts)).otherwise(0)
    )
    replicated_right = add_salt(
        right, _explode_range(when(is_hot, n_salts).otherwise(1))
    )
    return salted_left.join(replicated_right, [*on, "_salt"], how).drop("_salt")


def join_many_to_many(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Perform a salted inner join that balances hot keys even if their rows are exact duplicates.

    On the side with more rows for the key, identical rows are counted and each count is split
    across the salts. The other side is replicated, and the counts are expanded after the join.
    Salting depends only on row values, so task retries are deterministic.
    """
    hot_slots = _detect_hot_slots([left, right], on)
    if hot_slots is None:
        return left.join(right, list(on))
    n_salts = _n_salts(left)
    n_partitions = max(
        n_salts, _estimate_partition_count(left), _estimate_partition_count(right)
    )
    cold, hot = [], []
    for side, rows in enumerate((left, right)):
        flagged = _with_spread_side(rows, left, on, hot_slots)
        cold.append(flagged.filter(isnull("_spread_side")).drop("_spread_side"))
        salted_counts = _count_salted_rows(
            flagged.dropna(subset="_spread_side"), side, n_salts
        )
        hot.append(salted_counts.repartition(n_partitions, *on, "_salt"))

    cold_joined = cold[0].join(cold[1], list(on))
    hot_joined = _replicate_rows(
        hot[0].join(hot[1], [*on, "_salt"]), col("_copies_0") * col("_copies_1")
    )
    return cold_joined.unionByName(hot_joined.select(*_all_columns(cold_joined)))


def reduce_hot_keys(
    rows: DataFrame, on: Sequence[str], reducer: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `reducer` to the rows of hot keys, leaving all other rows unchanged."""
    hot_slots = _detect_hot_slots([rows], on)
    if hot_slots is None:
        return rows
    flagged = _with_spread_side(rows, rows, on, hot_slots)
    is_hot = isnotnull("_spread_side")
    hot, cold = (
        flagged.filter(condition).drop("_spread_side")
        for condition in (is_hot, ~is_hot)
    )
    return cold.unionByName(reducer(hot))


def _detect_hot_slots(
    sides: Sequence[DataFrame], on: Sequence[str]
) -> DataFrame | None:
    """Detect hot keys by sampling, and return each one's `_slot` and the side with more rows."""
    keys = union_all(
        rows.select(_key_hash(sides[0], on).alias("key"), lit(index).alias("side"))
        for index, rows in enumerate(sides)
    )
    slots = (
        keys.sample(min(1.0, _PROBES_PER_HOT_KEY / HOT_KEY_ROWS), seed=0)
        .groupBy("key")
        .agg(F.count("*").alias("n"), F.round(avg("side")).alias("side"))
        .filter(col("n") >= _PROBES_PER_HOT_KEY)
        .groupBy(pmod("key", _N_SLOTS).alias("_slot"))
        .agg(max_by("side", "n").cast("int").alias("_spread_side"))
        .toArrow()
    )
    return sides[0].sparkSession.createDataFrame(slots) if len(slots) else None


def _key_hash(reference: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join key, cast to the types in `reference` so equal keys match across types."""
    return xxhash64(
        *[col(name).try_cast(reference.schema[name].dataType) for name in on]
    )


def _row_hash(rows: DataFrame) -> Column:
    """Hash each row together with its partition id.

    Nested values are cast to strings because Spark cannot hash maps or variants.
    """
    nested_types = ArrayType, MapType, StructType, VariantType
    values = [
        value.cast("string") if isinstance(field.dataType, nested_types) else value
        for field, value in zip(rows.schema, _all_columns(rows))
    ]
    return F.hash(spark_partition_id(), *values)


def _with_spread_side(
    rows: DataFrame, reference: DataFrame, on: Sequence[str], hot_slots: DataFrame
) -> DataFrame:
    """Add `_spread_side`, which is null unless the row's key is hot."""
    hashed = rows.withColumn("_slot", pmod(_key_hash(reference, on), _N_SLOTS))
    return hashed.join(broadcast(hot_slots), "_slot", "left").drop("_slot")


def _count_salted_rows(hot_rows: DataFrame, side: int, n_salts: int) -> DataFrame:
    """Return each distinct row once per assigned `_salt`, with its row count for that salt."""
    count = col("_count")
    offset = col("_share")
    is_split_side = col("_spread_side") == side
    n_row_salts = when(is_split_side, least(count, lit(n_salts))).otherwise(n_salts)
    count_per_salt = call_function("div", count + (n_salts - 1 - offset), lit(n_salts))
    columns = _all_columns(hot_rows.drop("_spread_side"))
    return (
        hot_rows.groupBy(*columns, "_spread_side")
        .agg(F.count("*").alias("_count"))
        .withColumn("_share", _explode_range(n_row_salts))
        .select(
            *columns,
            pmod(F.hash(*columns) + offset, n_salts).alias("_salt"),
            when(is_split_side, count_per_salt)
            .otherwise(count)
            .alias(f"_copies_{side}"),
        )
    )


def _replicate_rows(rows: DataFrame, n_copies: Column) -> DataFrame:
    """Repeat each row `n_copies` times, exploding in two steps to keep the arrays small."""
    batches = rows.withColumn(
        "_step", _explode_range(F.ceil(n_copies / _COPIES_PER_STEP))
    )
    n_remaining = n_copies - col("_step") * _COPIES_PER_STEP
    return batches.withColumn(
        "_copy", _explode_range(least(n_remaining, lit(_COPIES_PER_STEP)))
    )


def _explode_range(stop: Column) -> Column:
    return explode(sequence(lit(0).cast("long"), stop - 1))


def _all_columns(rows: DataFrame) -> list[Column]:
    return [col(f"`{name}`") for name in rows.columns]


def _n_salts(rows: DataFrame) -> int:
    return max(_MIN_SALTS, _n_cores(rows))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def repartition_evenly(rows: DataFrame) -> DataFrame:
    """Repartition rows round-robin ahead of a compute-heavy stage.

    There is at least one partition per core, and a large input gets more than its scan has.
    """
    return rows.repartition(max(_n_cores(rows), _estimate_partition_count(rows)))


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Apply `repartition_evenly` only if the input is too small to use all cores."""
    return (
        repartition_evenly(rows)
        if _estimate_partition_count(rows) < _n_cores(rows)
        else rows
    )


def repartition_by_key(
    rows: DataFrame,
    on: Sequence[str],
    order: Sequence[str] = (),
    task_bytes: int = SORTING_TASK_BYTES,
) -> DataFrame:
    """Repartition by key into enough partitions to sort each in memory.

    Windows and aggregates over the added `KEY_HASH` and the key need no further shuffle. If given,
    the `order` columns are used for range partitioning and must be determined by the key.
    """
    n_partitions = _n_cores(rows) * ceil(
        _estimate_partition_count(rows, task_bytes) / _n_cores(rows)
    )
    hashed = rows.withColumn(KEY_HASH, F.hash(*on))
    if order:
        return hashed.repartitionByRange(n_partitions, *order, KEY_HASH)
    return hashed.repartition(n_partitions, KEY_HASH)


def _estimate_partition_count(
    rows: DataFrame, task_bytes: int = HEAVY_TASK_BYTES
) -> int:
    """Estimate the partition count from source table size statistics, without running a job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    ]
    unknown_size = int(
        rows.sparkSession.conf.get("spark.sql.defaultSizeInBytes").removesuffix("b")
    )
    if unknown_size in sizes:
        return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(sum(sizes) // task_bytes + 1, _MAX_TASKS)


def _n_cores(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism
