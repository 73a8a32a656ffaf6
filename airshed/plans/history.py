"""Update a feed's history table incrementally instead of refetching and rewriting all of it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit
from pyspark.sql.types import StringType

from airshed.functions import utc
from airshed.operators.merging import latest_versions
from airshed.operators.requests import DateRange
from airshed.plans.ingest import decode_feed
from airshed.plans.job import JobFolder, JobResult
from airshed.schema import (
    CITY,
    DATASET_MEASURES,
    FETCHED_AT,
    KEY,
    TABLE_SCHEMAS,
    TIME,
    build_schema,
)
from airshed.sources.snapshots import (
    PERIOD_DAYS,
    UpsertPrecedence,
    SnapshotTable,
    partition_by_period,
)


def open_readings_table(
    spark: SparkSession, path: str, feed: str, period_days: int = PERIOD_DAYS
) -> SnapshotTable:
    """Open a feed's readings table, partitioned by time."""
    return SnapshotTable(
        spark, path, TABLE_SCHEMAS[f"{feed}_readings"], partition_by_period(period_days)
    )


def open_history_table(
    spark: SparkSession, path: str, feed: str, period_days: int = PERIOD_DAYS
) -> SnapshotTable:
    """Open a table with one row per reading key, where `action` records how the row was written."""
    schema = build_schema(TABLE_SCHEMAS[f"{feed}_readings"], action=StringType())
    return SnapshotTable(spark, path, schema, partition_by_period(period_days))


def initialize_history(history: SnapshotTable, readings: DataFrame, feed: str) -> None:
    """Seed a new table from `open_history_table` with the latest reading per key, marked 'kept'."""
    if not history.exists():
        latest = latest_versions(readings, DATASET_MEASURES[feed])
        history.append(latest.withColumn("action", lit("kept")))


def upsert_responses(
    history: SnapshotTable,
    response_log: DataFrame,
    locations: DataFrame,
    feed: str,
    output_dir: str,
) -> JobResult:
    """Upsert the responses' readings, replacing existing rows with more recently fetched ones.

    Ties keep the existing row, so reapplying the same responses is idempotent. Only files that
    contain updated rows are rewritten.
    """
    folder = JobFolder.begin(history.spark, output_dir)
    readings, n_rejected = decode_feed(response_log, locations, feed, folder)
    precedence = UpsertPrecedence(
        FETCHED_AT, ("response_id", "position"), on_update={"action": "updated"}
    )
    changes = readings.drop("feed").withColumn("action", lit("inserted"))
    n_files = history.upsert(changes, KEY, precedence)
    history.tidy()
    return folder.finish(
        history.read(), n_rejected=n_rejected, n_files_rewritten=n_files
    )


def apply_retention(history: SnapshotTable, dates: DateRange) -> None:
    """Remove the rows outside `dates` from a table that is partitioned by time.

    Expired periods are dropped without being read. At most the two at the ends are rewritten.
    Their files are freed as far as `SnapshotTable.expire` may; `retired_paths` lists the others.
    """
    first_day, last_day = dates.day_indexes()
    day_start = utc.hour_start(col("day") * utc.HOURS_PER_DAY)
    boundary_days = history.spark.range(1).select(
        explode(lit([first_day, last_day])).alias("day")
    )
    boundary_partitions = history.partitions_of(
        boundary_days.select(day_start.alias(TIME))
    )
    expired = {
        period
        for period in history.partitions()
        if not min(boundary_partitions) <= period <= max(boundary_partitions)
    }

    is_retained = utc.in_day_range(TIME, first_day, last_day)
    partially_expired = history.partitions_of(
        history.read(boundary_partitions).filter(~is_retained)
    )
    if expired or partially_expired:
        history.replace(
            expired | partially_expired,
            history.read(partially_expired).filter(is_retained),
        )
    history.expire()


def summarize_retention_by_city(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return retained and removed row counts and the retained time range per city in `before`."""
    retained_stats = after.groupBy(CITY).agg(
        count("*").alias("n_kept"),
        F.min(TIME).alias("first_kept"),
        F.max(TIME).alias("last_kept"),
    )
    city_stats = (
        before.groupBy(CITY)
        .count()
        .join(retained_stats, CITY, "left")
        .fillna({"n_kept": 0})
    )
    n_removed = (col("count") - col("n_kept")).alias("n_removed")
    return city_stats.select(CITY, "n_kept", n_removed, "first_kept", "last_kept")
