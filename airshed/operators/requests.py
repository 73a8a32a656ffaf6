"""Request and backfill planning for the feed APIs."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    col,
    count,
    date_from_unix_date,
    lag,
    lit,
    when,
)

from airshed.functions import utc
from airshed.operators.gaps import daily_hour_masks
from airshed.operators.joins import broadcast_if_small, union_all
from airshed.operators.ordering import with_position
from airshed.schema import FEEDS, SITE, TIME
from airshed.workspace import materialize, measure_size

HISTORY_DAYS = 730


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of UTC dates from `start` to `end`."""

    start: date
    end: date

    @classmethod
    def trailing(cls, run_date: date, days: int = HISTORY_DAYS) -> "DateRange":
        """Return the range that ends the day before `run_date` and starts `days` before its end."""
        end = run_date - timedelta(days=1)
        return cls(end - timedelta(days=days), end)

    def day_indexes(self) -> tuple[int, int]:
        return utc.date_to_day_index(self.start), utc.date_to_day_index(self.end)


def distinct_sites(locations: DataFrame) -> DataFrame:
    """Return each distinct site with its occurrence count, numbered from 0 in list order."""
    sites = materialize(
        locations.groupBy(*SITE).agg(
            F.min("location_id").alias("location_id"), count("*").alias("n_listings")
        )
    )
    indexed = with_position(sites.rows, ["location_id"], n_rows=sites.n_rows)
    return indexed.select("position", "location_id", *SITE, "n_listings")


def plan_requests(
    locations: DataFrame, feeds: DataFrame, date_range: DateRange
) -> DataFrame:
    """Build one request per location and feed, with its URL and parameters."""
    return locations.join(_feed_details(feeds)).select(
        "location_id",
        "feed",
        *SITE,
        "url",
        lit(date_range.start.isoformat()).alias("start_date"),
        lit(date_range.end.isoformat()).alias("end_date"),
        "hourly",
        "time_zone",
    )


def logged_requests(
    response_log: DataFrame, locations: DataFrame, feeds: DataFrame
) -> DataFrame:
    """Return the distinct requests in a response log, for listed locations and known feeds."""
    responses = response_log.filter(col("feed").isin(*FEEDS))
    requests = responses.select(
        "location_id", "feed", "start_date", "end_date"
    ).distinct()
    return with_feed_details(requests.join(locations, "location_id"), feeds)


def with_feed_details(requests: DataFrame, feeds: DataFrame) -> DataFrame:
    """Add the `url`, the field list `hourly` and the `time_zone` of each request's `feed`."""
    return requests.join(_feed_details(feeds), "feed", "left")


def _feed_details(feeds: DataFrame) -> DataFrame:
    hourly = array_join("hourly_fields", ",").alias("hourly")
    return broadcast_if_small(
        measure_size(feeds.select("feed", "url", hourly, "time_zone"))
    )


def plan_backfill(
    locations: DataFrame, readings: DataFrame, date_range: DateRange
) -> DataFrame:
    """Return each listed site's ranges of consecutive days in `date_range` with missing hours."""
    first_day, last_day = date_range.day_indexes()
    coverage = daily_hour_masks(
        readings.filter(utc.in_day_range(TIME, first_day, last_day)), SITE
    ).select(*SITE, "day", bit_count("hours").alias("n_hours"))
    # A complete day closes each gap. A sentinel day after the range closes each site's last gap.
    sentinels = locations.select(
        *SITE, lit(last_day + 1).alias("day"), lit(utc.HOURS_PER_DAY).alias("n_hours")
    ).distinct()

    day, n_hours = col("day"), col("n_hours")
    is_complete = n_hours == utc.HOURS_PER_DAY
    site_window = Window.partitionBy(*SITE)
    day_window = site_window.orderBy("day")
    complete_days = (
        union_all([coverage, sentinels])
        .withColumn("is_listed", F.max(day).over(site_window) > last_day)
        .withColumn(
            "stray_hours",
            F.sum(when(is_complete, 0).otherwise(n_hours)).over(day_window),
        )
        .filter(col("is_listed") & is_complete)
    )
    gaps = complete_days.select(
        *SITE,
        "day",
        (lag(day, default=first_day - 1).over(day_window) + 1).alias("start"),
        (col("stray_hours") - lag("stray_hours", default=0).over(day_window)).alias(
            "present"
        ),
    )
    n_days = day - col("start")
    return gaps.filter(n_days > 0).select(
        *SITE,
        date_from_unix_date("start").alias("start_date"),
        date_from_unix_date(day - 1).alias("end_date"),
        (n_days * utc.HOURS_PER_DAY - col("present")).alias("n_absent_hours"),
    )
