"""Backfill gaps in the history tables: find incomplete days, fetch them and append missing hours.

The plan, the raw responses and the rows to append are each checkpointed before the next step, so
a job restarted on the same folder resumes the same work without repeating completed steps.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    max_by,
    struct,
)

from airshed.functions import utc
from airshed.operators.joins import ensure_parallelism, union_all
from airshed.operators.requests import DateRange, plan_backfill, with_feed_details
from airshed.plans.fetching import fetch
from airshed.plans.job import JobFolder, JobResult, collect_records
from airshed.schema import DATASET_MEASURES, FETCHED_AT, KEY, SITE, TIME
from airshed.sources import responses
from airshed.sources.services import DATED_REQUEST_KEY, DATES, Service
from airshed.sources.snapshots import SnapshotTable
from airshed.workspace import materialize, measure_size, run_concurrently


def backfill(
    histories: Mapping[str, SnapshotTable],
    locations: DataFrame,
    feeds: DataFrame,
    dates: DateRange,
    service: Service,
    output_dir: str,
    requests_per_wave: int | None = None,
) -> JobResult:
    """Append each listed site's missing hours within `dates` to each feed's history; return them.

    Existing rows are never modified. Requests without a usable response go to the `rejected` table.
    """
    folder = JobFolder.begin(locations.sparkSession, output_dir)
    plan = _write_if_absent(
        folder / "plan", _plan_backfill_requests(histories, locations, feeds, dates)
    )
    raw_responses = fetch(plan, service, folder / "fetch", requests_per_wave).rows
    sites = measure_size(locations)

    def backfill_feed(feed: str) -> tuple[DataFrame, DataFrame]:
        history = histories[feed]
        decoded = materialize(
            responses.decode(ensure_parallelism(raw_responses), sites, feed, keep=DATES)
        ).rows
        fetched_hours = materialize(_select_requested_hours(decoded, feed)).rows
        added = _write_if_absent(
            folder / f"added_{feed}", _exclude_existing_hours(history, fetched_hours)
        )
        history.append(_exclude_existing_hours(history, added))
        unusable = responses.rejected(decoded).select("response_id", "reason")
        return added.withColumn("feed", lit(feed)), unusable

    results = run_concurrently(
        folder.spark, {feed: partial(backfill_feed, feed) for feed in histories}
    )
    additions, rejections = zip(*results.values())

    is_absent = expr("http_status IS NULL AND body IS NULL").alias("is_absent")
    requests = raw_responses.select("response_id", *DATED_REQUEST_KEY, is_absent)
    reason = expr("if(is_absent, 'no_answer', reason)")
    failed = requests.join(union_all(rejections), "response_id")
    rejected = folder.write(
        "rejected", failed.select(*DATED_REQUEST_KEY, reason.alias("reason"))
    )
    added = union_all(additions)
    return folder.finish(
        added,
        n_rejected=rejected.n_rows,
        feeds=collect_records(_summarize_backfill(plan, added)),
    )


def _plan_backfill_requests(
    histories: Mapping[str, SnapshotTable],
    locations: DataFrame,
    feeds: DataFrame,
    dates: DateRange,
) -> DataFrame:
    """Plan one request per site, feed and range of incomplete days, using the site's lowest id."""
    gaps = union_all(
        plan_backfill(locations, history.read(), dates).withColumn("feed", lit(feed))
        for feed, history in histories.items()
    )
    location_ids = locations.groupBy(*SITE).agg(
        F.min("location_id").alias("location_id")
    )
    return with_feed_details(gaps.join(location_ids, list(SITE)), feeds)


def _write_if_absent(path: str, rows: DataFrame) -> DataFrame:
    """Write `rows` to `path` unless the table already exists, and return the stored rows."""
    table = SnapshotTable.like(rows, path)
    if not table.exists():
        table.append(rows)
    return table.read()


def _select_requested_hours(decoded: DataFrame, feed: str) -> DataFrame:
    """Return on-the-hour readings within their request's date range, keeping the last per key."""
    row = struct(*DATASET_MEASURES[feed], FETCHED_AT)
    return (
        responses.explode_hourly_readings(decoded, feed, keep=DATES)
        .filter(utc.calendar_date(TIME).between(*map(col, DATES)))
        .filter(col(TIME) == utc.hour_start(utc.hour_index(TIME)))
        .groupBy(*KEY)
        .agg(max_by(row, "position").alias("row"))
        .select(*KEY, "row.*")
    )


def _exclude_existing_hours(history: SnapshotTable, hours: DataFrame) -> DataFrame:
    existing_keys = history.read_matching(hours, KEY).select(*KEY).distinct()
    return hours.join(existing_keys, list(KEY), "left_anti")


def _summarize_backfill(plan: DataFrame, added: DataFrame) -> DataFrame:
    n_added = count_if(isnull("n_absent_hours"))
    return (
        union_all([plan.select("feed", "n_absent_hours"), added.select("feed")])
        .groupBy("feed")
        .agg(
            count("n_absent_hours").alias("n_requests"),
            n_added.alias("n_added_hours"),
            (F.sum("n_absent_hours") - n_added).alias("n_still_absent_hours"),
        )
    )
