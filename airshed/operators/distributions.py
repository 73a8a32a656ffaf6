"""Exact distributions: value counts, summary statistics, quantiles and histograms.

Spark's exact `percentile` collects a group's values in one task. Here values are counted first,
and the counts are ranked in range buckets, so no task holds a whole column or city.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    floor,
    get,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from airshed.functions.literals import array_literal
from airshed.functions.missing import nan_to_null
from airshed.functions.stats import has_multiple_values
from airshed.operators.joins import join_lookup
from airshed.operators.ordering import rank_by, with_bucket, with_prefix_sum
from airshed.operators.reshape import to_long_format, append_null_row, with_column_names
from airshed.workspace import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def value_counts(rows: DataFrame, column: str) -> DataFrame:
    """Return the count `n` of each value in `column`, excluding missing values."""
    return rows.dropna(subset=[column]).groupBy(column).agg(F.count("*").alias("n"))


def top_values(rows: DataFrame, column: str, top: int) -> DataFrame:
    """Return the `top` most frequent values, ranked from 1 with ties broken by ascending value."""
    order = [desc("n"), column]
    top_counts = value_counts(rows, column).orderBy(*order).limit(top)
    return top_counts.select(rank_by(*order).alias("rank"), column, "n")


def _ranked_values(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return each distinct `value` with its `count`, `before`, and its group's `n` and `mean`.

    `before` is the cumulative count of smaller values. Missing values are kept as one row with
    count 0, so a group without values still appears in the result.
    """
    group_keys = [*by, "column"]
    rows = rows.select(*by, *columns)
    counts = materialize(
        to_long_format(rows if by else append_null_row(rows), columns, by)
        .groupBy(*group_keys, "value")
        .agg(F.count("value").alias("count"))
    )
    count = col("count")
    totals = materialize(
        counts.rows.groupBy(*group_keys).agg(
            F.sum(count).alias("n"),
            try_divide(F.sum(count * col("value")), F.sum(count)).alias("mean"),
        )
    )
    ranked = with_prefix_sum(
        counts.rows, count, ["value"], group_keys, n_rows=counts.n_rows
    )
    return join_lookup(ranked, totals, group_keys)


def describe(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return count, mean, sample stddev, min, max and interpolated quartiles per group and column."""
    value, n = col("value"), col("n")
    sum_sq = F.sum(col("count") * (value - col("mean")) ** 2)
    std = when(has_multiple_values(value), sqrt(try_divide(sum_sq, n - 1))).when(
        n > 1, 0.0
    )
    return (
        _ranked_values(rows, columns, by)
        .groupBy(*by, "column", "n", "mean")
        .agg(
            std.alias("std"),
            F.min(value).alias("min_value"),
            *[
                _interpolate_quantile(quantile).alias(name)
                for name, quantile in QUARTILES.items()
            ],
            F.max(value).alias("max_value"),
        )
        .transform(with_column_names, columns)
    )


def _interpolate_quantile(quantile: float) -> Column:
    position = quantile * (col("n") - 1)
    lower, upper = (
        F.max(when(col("before") <= rank, col("value")))
        for rank in (floor(position), ceil(position))
    )
    return lower + (upper - lower) * (position - floor(position))


def histograms(rows: DataFrame, columns: Sequence[str], n_bins: int) -> DataFrame:
    """Count values in `n_bins` equal-width bins over each column's range, including empty bins.

    Each bin includes its lower edge, and the last also includes its upper edge. A constant column
    is given a range of width 1, and a column without values has no bins.
    """
    values = [nan_to_null(name) for name in columns]
    ranges = rows.agg(*[array(F.min(value), F.max(value)) for value in values]).first()
    edges = [_bin_edges(low or 0.0, high or 0.0, n_bins) for low, high in ranges]
    # Compare against the edges directly: division may put a value on an edge in the wrong bin.
    inner_edges = [col_edges[1:-1] for col_edges in edges]
    counts = (
        with_bucket(
            to_long_format(rows, columns).dropna(),
            "value",
            inner_edges,
            col("column"),
            "bin",
        )
        .groupBy("column", "bin")
        .count()
        .groupBy("column")
        .agg(map_from_entries(collect_list(struct("bin", "count"))).alias("counts"))
    )
    edge_array = get(array_literal(edges, "array<double>"), "column")
    index = col("bin")
    bins = counts.withColumn("bin", explode(sequence(lit(0), lit(n_bins - 1)))).select(
        "column",
        "bin",
        get(edge_array, index).alias("lower_edge"),
        get(edge_array, index + 1).alias("upper_edge"),
        zeroifnull(try_element_at("counts", index)).alias("n"),
    )
    return with_column_names(bins, columns)


def _bin_edges(low: float, high: float, n_bins: int) -> list[float]:
    if low == high:
        low, high = low - 0.5, high + 0.5
    width = (high - low) / n_bins
    return [low + index * width for index in range(n_bins)] + [high]
