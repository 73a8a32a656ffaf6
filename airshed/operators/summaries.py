"""Matrix-based aggregations that are hard to express with Spark's column functions.

Each task pre-aggregates its rows into one small summary per group with NumPy, and only the
summaries are shuffled and merged. A group of any size therefore shuffles one record per task.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from operator import add
from typing import Protocol, Self, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import spark_partition_id

MAX_GROUPS_IN_MEMORY = 10_000

_NUM_MERGE_BUCKETS = 256


class Summary(Protocol):
    """A mergeable aggregate whose size doesn't grow with the row count."""

    @classmethod
    def of(cls, matrix: np.ndarray) -> Self:
        """Summarize a matrix of rows, in which NaN represents null."""

    def __add__(self, other: Self) -> Self:
        """Merge two summaries."""

    def to_array(self) -> np.ndarray: ...

    @classmethod
    def from_array(cls, flat: np.ndarray) -> Self: ...


S = TypeVar("S", bound=Summary)


def summarize(
    rows: DataFrame, columns: Sequence[str], summary_cls: type[Summary], group: Column
) -> DataFrame:
    """Return one row per `group` value with its flattened `summary`. `group` must be non-null.

    Partitions are sorted by group first, so that a group isn't scattered across every batch.
    """
    return _aggregate_summaries(
        rows.sortWithinPartitions(group), columns, summary_cls, group
    )


def _aggregate_summaries(
    rows: DataFrame, columns: Sequence[str], summary_cls: type[Summary], group: Column
) -> DataFrame:
    cast_exprs = [f"double(`{name}`) AS _{index}" for index, name in enumerate(columns)]
    inputs = rows.withColumn("group", group).selectExpr("`group`", *cast_exprs)
    schema = f"group {inputs.dtypes[0][1]}, summary array<double>"

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partials = {}
        for batch in batches:
            for key, matrix in _split_batch_by_group(batch):
                partials[key] = (
                    partials[key] + summary_cls.of(matrix)
                    if key in partials
                    else summary_cls.of(matrix)
                )
            if len(partials) >= MAX_GROUPS_IN_MEMORY:
                yield _to_batch(partials)
                partials = {}
        if partials:
            yield _to_batch(partials)

    def merge_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partials = (
            flat.values.to_numpy() for batch in batches for flat in batch["summary"]
        )
        yield _to_batch({key[0]: reduce(add, map(summary_cls.from_array, partials))})

    return (
        inputs.mapInArrow(aggregate_partition, schema)
        .groupBy("group")
        .applyInArrow(merge_group, schema)
    )


def collect_summaries(
    rows: DataFrame, columns: Sequence[str], summary_cls: type[S], group: Column
) -> dict[object, S]:
    """Collect summaries in key order for a low-cardinality `group`, such as a flag or month."""
    collected = sorted(
        _aggregate_summaries(rows, columns, summary_cls, group).collect()
    )
    return {key: summary_cls.from_array(np.array(flat)) for key, flat in collected}


def summarize_all(rows: DataFrame, columns: Sequence[str], summary_cls: type[S]) -> S:
    """Summarize all rows, merging in buckets so no single reducer receives every task's summary."""
    bucket_summaries = collect_summaries(
        rows, columns, summary_cls, spark_partition_id() % _NUM_MERGE_BUCKETS
    )
    return sum(bucket_summaries.values(), summary_cls.of(np.zeros((0, len(columns)))))


def _split_batch_by_group(
    batch: pa.RecordBatch,
) -> Iterable[tuple[pa.Scalar, np.ndarray]]:
    groups = batch.column(0).dictionary_encode()
    codes = groups.indices.to_numpy()
    matrix = np.column_stack(
        [array.to_numpy(zero_copy_only=False) for array in batch.columns[1:]]
    )
    end_offsets = np.cumsum(np.bincount(codes))
    return zip(
        groups.dictionary,
        np.split(matrix[np.argsort(codes, kind="stable")], end_offsets[:-1]),
    )


def _to_batch(summaries: dict[pa.Scalar, Summary]) -> pa.RecordBatch:
    flat = [summary.to_array() for summary in summaries.values()]
    return pa.record_batch({"group": list(summaries), "summary": flat})
