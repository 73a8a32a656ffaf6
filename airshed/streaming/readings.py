"""Streaming jobs over stored readings: latest versions, daily means and the air-weather join."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit

from airshed.functions import utc
from airshed.functions.missing import nan_to_null_columns
from airshed.operators.joins import join_lookup, union_all
from airshed.operators.merging import merge_fetches
from airshed.operators.seasonality import mean_and_count
from airshed.schema import CITY, FEEDS, FETCHED_AT, KEY, TARGET, TIME
from airshed.sources.snapshots import (
    PERIOD_DAYS,
    UpsertPrecedence,
    SnapshotTable,
    partition_by_date_period,
    partition_by_period,
)
from airshed.streaming.job import StreamJob
from airshed.workspace import materialize, run_concurrently

_FETCH_KEY = [*KEY, FETCHED_AT]


def upsert_latest_readings(
    readings: DataFrame,
    measures: Sequence[str],
    output_dir: str,
    period_days: int = PERIOD_DAYS,
) -> StreamJob:
    """Upsert the most recently fetched row for each reading key into the `latest` table."""
    stream = readings.select(*KEY, *measures, FETCHED_AT)
    latest = SnapshotTable.like(
        stream, f"{output_dir}/latest", partition_by_period(period_days)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        _upsert_latest_batch(latest, batch, measures, batch_id)

    return StreamJob(stream, process_batch, {"latest": latest}, output_dir)


def maintain_daily_means(
    readings: DataFrame,
    output_dir: str,
    measure: str = TARGET,
    period_days: int = PERIOD_DAYS,
) -> StreamJob:
    """Maintain each city's daily mean in the `daily` table, using the latest fetch of each hour.

    A revised reading must retract the value it replaces, so the means are recomputed from the
    `latest` table for the cities and days affected by each batch.
    """

    def compute_daily_means(hourly_readings: DataFrame) -> DataFrame:
        grouped = hourly_readings.groupBy(
            CITY, utc.calendar_date(TIME).alias("obs_date")
        )
        return grouped.agg(*mean_and_count(measure))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        _upsert_latest_batch(latest, batch, [measure], batch_id)
        daily.upsert(
            compute_daily_means(_read_affected_days(latest, batch)),
            ["obs_date", CITY],
            batch_id=batch_id,
        )

    stream = readings.select(*KEY, measure, FETCHED_AT)
    latest = SnapshotTable.like(
        stream, f"{output_dir}/latest", partition_by_period(period_days)
    )
    daily_layout = partition_by_date_period("obs_date", period_days)
    daily = SnapshotTable.like(
        compute_daily_means(stream), f"{output_dir}/daily", daily_layout
    )
    return StreamJob(
        stream, process_batch, {"latest": latest, "daily": daily}, output_dir
    )


def join_reading_streams(
    air: DataFrame, weather: DataFrame, output_dir: str, period_days: int = PERIOD_DAYS
) -> StreamJob:
    """Join air and weather fetches for the same hour and append every pair to `combined`.

    A matching row can arrive arbitrarily late, so a stream-stream join would hold both full
    histories in its state store. Instead, past fetches are kept in the `air` and `weather` tables.
    """

    def open_table(name: str, df: DataFrame) -> SnapshotTable:
        return SnapshotTable.like(
            df, f"{output_dir}/{name}", partition_by_period(period_days)
        )

    tables = {"air": open_table("air", air), "weather": open_table("weather", weather)}
    empty_combined = merge_fetches(
        *[table.read(partitions=()) for table in tables.values()]
    )
    tables["combined"] = open_table("combined", empty_combined)

    def get_stored_and_new_fetches(
        batch: DataFrame, feed: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return the feed's stored fetches for the batch's keys and its deduplicated new ones."""
        stored = materialize(tables[feed].read_matching(batch, KEY)).rows
        incoming = batch.filter(col("feed") == feed).select(*stored.columns)
        new = incoming.dropDuplicates(_FETCH_KEY).join(stored, _FETCH_KEY, "left_anti")
        return stored, materialize(new).rows

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        lookups = {
            feed: partial(get_stored_and_new_fetches, batch, feed) for feed in FEEDS
        }
        fetches = run_concurrently(batch.sparkSession, lookups)
        (stored_air, new_air), (stored_weather, new_weather) = (
            fetches["air"],
            fetches["weather"],
        )
        joined_dfs = [
            merge_fetches(new_air, stored_weather.unionByName(new_weather)),
            merge_fetches(stored_air, new_weather),
        ]
        # Commit the joined rows first: once the fetches are stored, a replay would not join them.
        tables["combined"].append(union_all(joined_dfs), batch_id)
        tables["air"].append(new_air, batch_id)
        tables["weather"].append(new_weather, batch_id)

    tagged_streams = [
        air.withColumn("feed", lit("air")),
        weather.withColumn("feed", lit("weather")),
    ]
    return StreamJob(union_all(tagged_streams), process_batch, tables, output_dir)


def _read_affected_days(table: SnapshotTable, batch: DataFrame) -> DataFrame:
    """Read all stored hourly rows for each (city, day) pair in the batch."""
    day = utc.day_index(TIME).alias("day")
    affected_days = materialize(batch.select(CITY, day).distinct())
    boundary_hours = explode(array(lit(0), lit(utc.HOURS_PER_DAY - 1))).alias("hour")
    day_bounds = affected_days.rows.select("day", boundary_hours).select(
        utc.hour_start(col("day") * utc.HOURS_PER_DAY + col("hour")).alias(TIME)
    )
    hourly_readings = table.read_spanned(day_bounds, TIME).select("*", day)
    return join_lookup(hourly_readings, affected_days, [CITY, "day"], "left_semi")


def _upsert_latest_batch(
    latest: SnapshotTable, batch: DataFrame, measures: Sequence[str], batch_id: int
) -> None:
    changes = batch.select(*KEY, *nan_to_null_columns(measures), FETCHED_AT)
    latest.upsert(changes, KEY, UpsertPrecedence(FETCHED_AT), batch_id)
