"""Intermediate tables in the shared folder that `spark.checkpoint.dir` names.

Results that several stages read are written there as Parquet. That cuts their lineage,
outlives any executor and lets each reader prune columns.
"""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass, replace
from functools import cache
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    count,
    lit,
    map_keys,
    map_values,
    octet_length,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from airshed.filesystem import SharedPath
from airshed.schema import InputError

# Conservative size estimate for one fixed-width value in a hash table.
BYTES_PER_VALUE = 16
MAX_CONCURRENT_ACTIONS = 6

K = TypeVar("K")
T = TypeVar("T")

_scoped_scratch_root: ContextVar[str | None] = ContextVar("brief_root", default=None)


@dataclass(frozen=True)
class Sized:
    """A DataFrame with measured upper bounds on its row count and in-memory size."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    def view(self, transform: Callable[[DataFrame], DataFrame]) -> "Sized":
        """Apply a filter or projection, keeping the same size bounds."""
        return replace(self, rows=transform(self.rows))


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only a local session may leave it unset."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="airshed-"))
    return context.getCheckpointDir()


def new_output_dir(spark: SparkSession, job_name: str) -> str:
    """Return a unique directory path for the persistent outputs of one job run."""
    return f"{get_shared_root(spark)}/airshed-output/{job_name}-{uuid4().hex}"


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch path, cleaned up when the application or `brief_scratch` exits."""
    root = _scoped_scratch_root.get() or _get_scratch_root(
        spark.sparkContext.applicationId, get_shared_root(spark)
    )
    return f"{root}/{uuid4().hex}"


@contextmanager
def brief_scratch(spark: SparkSession) -> Iterator[None]:
    """Write scratch tables created in this block to a new directory that is deleted on exit."""
    root = new_scratch_dir(spark)
    token = _scoped_scratch_root.set(root)
    try:
        yield
    finally:
        _scoped_scratch_root.reset(token)
        SharedPath(spark, root).remove()


@cache
def _get_scratch_root(application_id: str, root: str) -> str:
    path = f"{root}/airshed-scratch/{application_id}-{uuid4().hex}"
    SharedPath(SparkSession.active(), path).make_temporary_folder()
    return path


def claim_output_path(spark: SparkSession, path: str) -> str:
    """Return `path` after checking that it is unused or holds the output of an earlier run.

    The first run writes a marker file next to the output. Later runs may overwrite the output only
    if the marker exists, so a mistyped output path cannot destroy unrelated files.
    """
    parent_dir, separator, name = path.rpartition("/")
    marker = SharedPath(spark, f"{parent_dir}{separator}.{name}.airshed")
    if not marker.exists():
        if SharedPath(spark, path).exists():
            raise InputError(f"{path} exists and is not the output of an earlier run")
        marker.write_text("")
    return path


def overwrite_table(df: DataFrame, path: str) -> Sized:
    """Write `df` to `path` as Parquet, overwriting any earlier run's output, and read it back."""
    return _write_with_size_metrics(
        df, claim_output_path(df.sparkSession, path), "overwrite"
    )


def materialize(df: DataFrame) -> Sized:
    """Compute `df` once and store the result in a scratch table."""
    return _write_with_size_metrics(
        df, new_scratch_dir(df.sparkSession), "errorifexists"
    )


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> Sized:
    """Materialize the result of `compute`, then delete its intermediate scratch tables."""
    path = new_scratch_dir(spark)
    with brief_scratch(spark):
        return _write_with_size_metrics(compute(), path, "errorifexists")


def _write_with_size_metrics(df: DataFrame, path: str, mode: str) -> Sized:
    size_metrics = Observation()
    df.observe(size_metrics, *_size_aggregates(df)).write.parquet(path, mode=mode)
    return Sized(
        df.sparkSession.read.schema(df.schema).parquet(path), **size_metrics.get
    )


def measure_size(df: DataFrame) -> Sized:
    """Measure the size of a DataFrame that is cheap to rescan, such as a stored table."""
    return Sized(df, *df.agg(*_size_aggregates(df)).first())


def _size_aggregates(df: DataFrame) -> list[Column]:
    column_bytes = [
        _estimate_bytes(col(f"`{field.name}`"), field.dataType) for field in df.schema
    ]
    row_bytes = sum(column_bytes, lit(BYTES_PER_VALUE).cast("long"))
    return [
        count("*").alias("n_rows"),
        coalesce(F.sum(row_bytes), lit(0)).alias("n_bytes"),
    ]


def _estimate_bytes(value: Column, data_type: DataType) -> Column | int:
    """Estimate an upper bound on a value's size in bytes, including nested values.

    Returns an int for fixed-width types and a Column otherwise.
    """
    if isinstance(data_type, (StringType, BinaryType)):
        return BYTES_PER_VALUE + zeroifnull(octet_length(value)).cast("long")
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            BYTES_PER_VALUE,
        )
    if isinstance(data_type, MapType):
        key_bytes = _estimate_bytes(map_keys(value), ArrayType(data_type.keyType))
        return key_bytes + _estimate_bytes(
            map_values(value), ArrayType(data_type.valueType)
        )
    if not isinstance(data_type, ArrayType):
        return BYTES_PER_VALUE
    element_bytes = _estimate_bytes(value[0], data_type.elementType)
    if isinstance(element_bytes, int):
        return BYTES_PER_VALUE + element_bytes * zeroifnull(array_size(value)).cast(
            "long"
        )
    zero = lit(0).cast("long")
    total_bytes = aggregate(
        value, zero, lambda acc, x: acc + _estimate_bytes(x, data_type.elementType)
    )
    return BYTES_PER_VALUE + zeroifnull(total_bytes)


def run_concurrently(
    spark: SparkSession, actions: Mapping[K, Callable[[], T]]
) -> dict[K, T]:
    """Run independent Spark actions concurrently so stragglers don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}
