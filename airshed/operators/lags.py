"""Lag and lead values, computed in blocks so that a long series is distributed across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    floor,
    inline,
    isnull,
    lit,
    row_number,
    sequence,
    struct,
)

from airshed.functions import utc
from airshed.functions.missing import nan_to_null_columns
from airshed.operators.joins import KEY_HASH, repartition_by_key, reduce_hot_keys
from airshed.operators.merging import latest_versions
from airshed.operators.ordering import with_range_bucket
from airshed.schema import CITY, COORDINATES, KEY, ROW_ID, SITE, TIME
from airshed.workspace import materialize

BLOCK_LENGTH = 4096
HOUR_INDEX = "hour_index"


def lagged(column: str, lag: int) -> Column:
    """Return the lag value of `column` added by `with_lags` or `with_row_lags`."""
    return col(f"_lag_{lag}")[column]


def lead_column(column: str, lead: int) -> Column:
    """Return the lead value of `column` added by `with_lags`."""
    return col(f"_lead_{lead}")[column]


def with_lags(
    rows: DataFrame,
    index: str,
    columns: Sequence[str],
    lags: Sequence[int],
    by: Sequence[str] = (),
    leads: Sequence[int] = (),
    versions: tuple[str, str] | None = None,
) -> DataFrame:
    """Add the values of `columns` at exactly `index - lag` and `index + lead` for each offset.

    `index` is an integer that is unique within a `by` group, such as a position or an hour. Values
    are null where no row has the target index. Read lags with `lagged` and leads with
    `lead_column`.

    To deduplicate rows, pass `versions` as (key column, version column). Only the highest version
    of each row is kept, reusing the sort that computes the lags.
    """
    if min([*lags, *leads]) < 0:
        raise ValueError("Lags cannot be negative")
    max_lag = max(lags)
    max_lead = max(leads, default=0)
    block_size = max(BLOCK_LENGTH, max_lag, max_lead)
    # Replicate boundary rows into the adjacent blocks that need them for lags and leads.
    first, primary, last = (
        floor((col(index) + n) / block_size) for n in (-max_lead, 0, max_lag)
    )
    blocks = repartition_by_key(
        rows.withColumn("_block", explode(sequence(first, last))), [*by, "_block"]
    )
    block_window = Window.partitionBy(KEY_HASH, *by, "_block")
    if versions:
        key_col, version_col = versions
        next_key = F.lead(key_col).over(
            block_window.orderBy(index, key_col, version_col)
        )
        flagged = blocks.withColumn("_is_outdated", next_key.eqNullSafe(col(key_col)))
        blocks = flagged.filter(~col("_is_outdated")).drop("_is_outdated")
    ordered_window = block_window.orderBy(index)
    values = F.first(struct(*columns))
    offsets = {f"_lag_{lag}": -lag for lag in lags} | {
        f"_lead_{lead}": lead for lead in leads
    }
    shifted = {
        name: values.over(ordered_window.rangeBetween(n, n))
        for name, n in offsets.items()
    }
    return (
        blocks.withColumns(shifted)
        .filter(col("_block") == primary)
        .drop("_block", KEY_HASH)
    )


def with_hourly_lags(
    observations: DataFrame,
    measures: Sequence[str],
    columns: Sequence[str],
    lags: Sequence[int],
    leads: Sequence[int] = (),
) -> DataFrame:
    """Return each site's hourly `measures` with `HOUR_INDEX` and the lags and leads of `columns`.

    Rows are deduplicated by site and time, keeping the last in file order. NaN becomes null.
    """
    # Adding zero normalizes a coordinate of -0.0 to 0.0.
    site_columns = [CITY, *[(col(name) + 0.0).alias(name) for name in COORDINATES]]
    rows = observations.select(
        TIME, *site_columns, *nan_to_null_columns(measures), ROW_ID
    )
    reduced = reduce_hot_keys(
        rows, KEY, lambda df: latest_versions(df, measures, version=ROW_ID)
    )
    indexed = reduced.withColumn(HOUR_INDEX, utc.hour_index(TIME))
    return with_lags(
        indexed, HOUR_INDEX, columns, lags, SITE, leads, versions=(TIME, ROW_ID)
    )


def with_row_lags(
    rows: DataFrame,
    order: str,
    columns: Sequence[str],
    lags: Sequence[int],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the values of `columns` lagged by each row offset in `lags` within a `by` group.

    `order` must be unique within a group but may have gaps. The rows are shuffled once, into range
    buckets; each bucket also gets a copy of the preceding rows that its lags need.
    """
    if min(lags) < 0:
        raise ValueError("Lags cannot be negative")
    max_lag = max(*lags, 1)
    bucketed = with_range_bucket(rows, [*by, order], rows.count(), "_bucket")
    bucket_window = Window.partitionBy(*by, "_bucket")
    reverse_rank = row_number().over(bucket_window.orderBy(desc(order)))
    tail_rows = bucketed.withColumn("_place", reverse_rank).filter(
        col("_place") <= max_lag
    )

    tail_window = Window.partitionBy(*by).orderBy(order)
    preceding = collect_list(struct(*rows.columns)).over(
        tail_window.rowsBetween(-max_lag, -1)
    )
    overlap_rows = (
        tail_rows.withColumns(
            {"_rows": preceding, "_previous": F.lag("_bucket").over(tail_window)}
        )
        .filter(col("_previous") < col("_bucket"))
        .select(inline("_rows"), "_bucket", lit(True).alias("_is_borrowed"))
    )
    values = struct(*columns)
    ordered_window = bucket_window.orderBy(order)
    return (
        bucketed.unionByName(materialize(overlap_rows).rows, allowMissingColumns=True)
        .withColumns(
            {f"_lag_{lag}": F.lag(values, lag).over(ordered_window) for lag in lags}
        )
        .filter(isnull("_is_borrowed"))
        .drop("_bucket", "_is_borrowed")
    )
