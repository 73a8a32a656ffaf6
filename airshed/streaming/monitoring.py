"""Streaming aggregations that keep one small record per group in Spark's state store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when

from airshed.functions import utc
from airshed.functions.missing import nan_to_null
from airshed.functions.stats import sample_std
from airshed.schema import CITY, FETCHED_AT, TARGET, TIME
from airshed.sources.snapshots import PartitionLayout, SnapshotTable
from airshed.streaming.job import StreamJob
from airshed.workspace import materialize

HTTP_OK = 200


def maintain_hourly_statistics(
    observations: DataFrame, output_dir: str, measure: str = TARGET
) -> StreamJob:
    """Maintain a measure's statistics per city and hour of day in the `profile` table."""
    value = nan_to_null(measure)
    profile = observations.groupBy(CITY, utc.hour_of_day(TIME).alias("hour")).agg(
        count(value).alias("n_obs"),
        count_if(value.isNull()).alias("n_missing"),
        avg(value).alias(f"mean_{measure}"),
        sample_std(value).alias(f"std_{measure}"),
        F.min(value).alias(f"min_{measure}"),
        F.max(value).alias(f"max_{measure}"),
    )
    layout = PartitionLayout(cluster=CITY, sort_by=(CITY,))
    return _upsert_streaming_aggregate(
        profile, [CITY, "hour"], "profile", layout, output_dir
    )


def maintain_fetch_status_counts(log: DataFrame, output_dir: str) -> StreamJob:
    """Count successful, failed and unanswered requests per feed and day in the `statuses` table."""
    status = col("http_status")
    counts = log.groupBy("feed", utc.calendar_date(FETCHED_AT).alias("fetch_date")).agg(
        count("*").alias("n_responses"),
        count_if(status == HTTP_OK).alias("n_ok"),
        count_if(status != HTTP_OK).alias("n_error"),
        count_if(status.isNull()).alias("n_no_answer"),
        F.max(when(status == HTTP_OK, col(FETCHED_AT))).alias("last_ok_at"),
    )
    layout = PartitionLayout("year(fetch_date)")
    return _upsert_streaming_aggregate(
        counts, ["fetch_date", "feed"], "statuses", layout, output_dir
    )


def _upsert_streaming_aggregate(
    aggregate: DataFrame,
    key: Sequence[str],
    table_name: str,
    layout: PartitionLayout,
    output_dir: str,
) -> StreamJob:
    """Build a job that upserts the groups updated by each micro-batch into a table."""
    table = SnapshotTable.like(aggregate, f"{output_dir}/{table_name}", layout)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch so the state store is updated even when a replay skips the upsert.
        table.upsert(materialize(batch).rows, key, batch_id=batch_id)

    return StreamJob(
        aggregate, process_batch, {table_name: table}, output_dir, output_mode="update"
    )
