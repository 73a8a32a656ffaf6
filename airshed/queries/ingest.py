"""Plan and send API requests, and decode the responses into hourly readings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from airshed.operators.joins import union_all
from airshed.operators.requests import (
    DateRange,
    distinct_sites,
    logged_requests,
    plan_backfill,
    plan_requests,
)
from airshed.plans import history
from airshed.plans.backfill import backfill
from airshed.plans.fetching import MAX_ATTEMPTS, fetch, fetch_with_retries
from airshed.plans.ingest import ingest_history
from airshed.queries.inputs import read_response_inputs
from airshed.queries.shared_sql import (
    DECODED_RESPONSES_SQL,
    KEY_SQL,
    READINGS_SQL,
    SITE_SQL,
    format_sql_list,
)
from airshed.schema import (
    AIR_MEASURES,
    CITY,
    FEEDS,
    FETCHED_AT,
    KEY,
    MEASURES,
    SITE,
    WEATHER_MEASURES,
)
from airshed.sources import responses
from airshed.sources.services import (
    DATED_REQUEST_KEY,
    AttemptReplayService,
    DateRangeReplayService,
    LatestReplayService,
    Service,
)
from airshed.sources.tables import read_table
from airshed.workspace import measure_size, new_output_dir

RUN_DATE = date(2025, 1, 1)
ROLL_DATE = date(2025, 3, 15)


def location_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct sites in listing order. A site listed twice is still fetched twice."""
    return distinct_sites(read_table(spark, data_dir, "locations"))


LOCATION_DIMENSION_SQL = f"""
SELECT row_number() OVER (ORDER BY min(location_id)) - 1 AS position,
       min(location_id) AS location_id, {SITE_SQL}, count(*) AS n_listings
FROM locations GROUP BY {SITE_SQL}
"""


def request_plan(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Plan one request per location and feed for the two years ending the day before `run_date`."""
    locations, feeds = (
        read_table(spark, data_dir, name) for name in ("locations", "feeds")
    )
    return plan_requests(locations, feeds, DateRange.trailing(run_date))


REQUEST_PLAN_SQL = f"""
SELECT location_id, feed, {SITE_SQL}, url, '2023-01-01' AS start_date, '2024-12-31' AS end_date,
       coalesce(list_aggregate(hourly_fields, 'string_agg', ','), '') AS hourly, time_zone
FROM locations, feeds
"""


def backfill_request_plan(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find the date ranges with missing hours per site and feed, so only those are fetched."""
    locations = read_table(spark, data_dir, "locations")
    date_range = DateRange.trailing(run_date)
    return union_all(
        plan_backfill(
            locations, read_table(spark, data_dir, f"{feed}_readings"), date_range
        ).select(
            *SITE, lit(feed).alias("feed"), "start_date", "end_date", "n_absent_hours"
        )
        for feed in FEEDS
    )


BACKFILL_REQUEST_PLAN_SQL = f"""
WITH {READINGS_SQL},
stored AS (
    SELECT feed, {SITE_SQL}, timestamp_utc::DATE AS day, count(DISTINCT timestamp_utc) AS n_hours
    FROM (SELECT 'air' AS feed, * FROM air UNION ALL SELECT 'weather', * FROM weather)
    GROUP BY ALL
),
wanted AS (
    SELECT *, DATE '2023-01-01' + unnest(range(731))::INT AS day
    FROM (SELECT DISTINCT {SITE_SQL}, unnest(['air', 'weather']) AS feed FROM locations)
),
incomplete AS (
    SELECT *, day - (row_number() OVER (PARTITION BY {SITE_SQL}, feed ORDER BY day))::INT AS run
    FROM wanted LEFT JOIN stored USING ({SITE_SQL}, feed, day)
    WHERE coalesce(n_hours, 0) < 24
)
SELECT {SITE_SQL}, feed, min(day) AS start_date, max(day) AS end_date,
       sum(24 - coalesce(n_hours, 0))::BIGINT AS n_absent_hours
FROM incomplete GROUP BY {SITE_SQL}, feed, run
"""


def fetch_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    service: Service | None = None,
    requests_per_wave: int | None = None,
) -> DataFrame:
    """Send the planned requests and store the raw responses. Replays the log by default."""
    service = service or LatestReplayService(
        read_table(spark, data_dir, "api_responses")
    )
    plan = request_plan(spark, data_dir, run_date)
    output_dir = output_dir or new_output_dir(spark, "fetch")
    responses_df = fetch(plan, service, output_dir, requests_per_wave).rows
    return responses_df.select("location_id", "feed", CITY, "http_status", "body")


FETCH_RESPONSES_SQL = """
SELECT location_id, feed, city, http_status, body
FROM (SELECT * FROM locations, feeds) LEFT JOIN api_responses USING (location_id, feed)
QUALIFY row_number() OVER (
    PARTITION BY location_id, feed ORDER BY fetched_at DESC, response_id DESC
) = 1
"""


def refetch_failed_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_attempts: int = MAX_ATTEMPTS,
    service: Service | None = None,
) -> DataFrame:
    """Retry each logged request until its response is usable or `max_attempts` is reached.

    By default, the logged attempts are replayed in order.
    """
    log, locations, feeds = (
        read_table(spark, data_dir, name)
        for name in ("api_responses", "locations", "feeds")
    )
    responses_df = fetch_with_retries(
        logged_requests(log, locations, feeds),
        service or AttemptReplayService(log),
        output_dir or new_output_dir(spark, "refetch"),
        max_attempts,
    ).rows
    return responses_df.select(
        *DATED_REQUEST_KEY, "n_attempts", "outcome", "http_status", "body"
    )


REFETCH_FAILED_RESPONSES_SQL = f"""
WITH {DECODED_RESPONSES_SQL},
attempts AS (
    SELECT *, row_number() OVER (
        PARTITION BY {format_sql_list(DATED_REQUEST_KEY)} ORDER BY fetched_at, response_id
    )::INT AS n_attempts
    FROM judged WHERE verdict <> 'unknown_location'
),
requests AS (
    SELECT {format_sql_list(DATED_REQUEST_KEY)},
           min(n_attempts) FILTER (verdict = 'usable' AND n_attempts <= 3) AS first_usable
    FROM attempts GROUP BY ALL
)
SELECT {format_sql_list(DATED_REQUEST_KEY)}, n_attempts,
       CASE WHEN first_usable = 1 THEN 'ok' WHEN first_usable > 1 THEN 'recovered'
            ELSE 'failed' END AS outcome,
       http_status, body
FROM (SELECT *, coalesce(first_usable, 3) AS n_attempts FROM requests)
LEFT JOIN attempts USING ({format_sql_list(DATED_REQUEST_KEY)}, n_attempts)
"""


def backfill_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    service: Service | None = None,
) -> DataFrame:
    """Fetch incomplete days for both feeds, insert the missing hours and return the new rows."""
    output_dir = output_dir or new_output_dir(spark, "backfill")
    locations, feeds = (
        read_table(spark, data_dir, name) for name in ("locations", "feeds")
    )
    service = service or DateRangeReplayService(
        read_table(spark, data_dir, "api_responses"), locations
    )
    tables = {
        feed: history.open_readings_table(spark, f"{output_dir}/{feed}", feed)
        for feed in FEEDS
    }
    for feed, table in tables.items():
        if not table.exists():
            table.append(read_table(spark, data_dir, f"{feed}_readings"))
    date_range = DateRange.trailing(run_date)
    inserted_df = backfill(
        tables, locations, feeds, date_range, service, f"{output_dir}/{run_date}"
    ).rows
    return inserted_df.select("feed", *KEY, *MEASURES, FETCHED_AT)


BACKFILL_HISTORY_SQL = f"""
WITH {READINGS_SQL}, {DECODED_RESPONSES_SQL},
runs({SITE_SQL}, feed, first_day, last_day) AS ({BACKFILL_REQUEST_PLAN_SQL}),
answers AS (
    SELECT DISTINCT ON ({SITE_SQL}, feed, first_day) response_id, first_day, last_day
    FROM runs JOIN bodies USING ({SITE_SQL}, feed)
    WHERE start_date <= last_day AND end_date >= first_day
    ORDER BY fetched_at DESC, response_id DESC
),
stored AS (
    SELECT 'air' AS feed, {KEY_SQL} FROM air UNION SELECT 'weather', {KEY_SQL} FROM weather
)
SELECT DISTINCT ON (feed, {KEY_SQL}) feed, {KEY_SQL}, {format_sql_list(MEASURES)}, fetched_at
FROM answers JOIN decoded USING (response_id) ANTI JOIN stored USING (feed, {KEY_SQL})
WHERE timestamp_utc::DATE BETWEEN first_day AND last_day AND minute(timestamp_utc) = 0
ORDER BY position DESC
"""


def validate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every stored response to identify which ones need refetching."""
    log, locations = read_response_inputs(spark, data_dir)
    sites = measure_size(locations)
    return union_all(
        responses.summarize_response_validation(
            responses.decode(log, sites, feed), feed
        )
        for feed in FEEDS
    )


VALIDATE_RESPONSES_SQL = f"""
WITH {DECODED_RESPONSES_SQL}
SELECT response_id, feed, city, http_status, verdict,
       CASE WHEN verdict = 'usable' THEN count(instant) END AS n_hours,
       CASE WHEN verdict = 'usable' THEN 7 * count(instant) - count(number) END AS n_nulls
FROM judged LEFT JOIN elements USING (response_id)
GROUP BY response_id, feed, city, http_status, verdict
"""


def ingest_air_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the air responses into one hourly CSV dataset for all sites and read it back."""
    output_dir = output_dir or new_output_dir(spark, "air")
    return ingest_history(
        *read_response_inputs(spark, data_dir), "air", output_dir
    ).rows


INGEST_AIR_HISTORY_SQL = f"""
WITH {DECODED_RESPONSES_SQL}
SELECT {KEY_SQL}, {format_sql_list(AIR_MEASURES)} FROM decoded WHERE feed = 'air'
"""


def ingest_weather_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the weather responses into one hourly CSV dataset for all sites and read it back."""
    output_dir = output_dir or new_output_dir(spark, "weather")
    return ingest_history(
        *read_response_inputs(spark, data_dir), "weather", output_dir
    ).rows


INGEST_WEATHER_HISTORY_SQL = f"""
WITH {DECODED_RESPONSES_SQL}
SELECT {KEY_SQL}, {format_sql_list(WEATHER_MEASURES)} FROM decoded WHERE feed = 'weather'
"""


def upsert_air_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the air responses into the history table and return each row with its merge action."""
    output_dir = output_dir or new_output_dir(spark, "air-history")
    table = history.open_history_table(spark, f"{output_dir}/history", "air")
    history.initialize_history(
        table, read_table(spark, data_dir, "air_readings"), "air"
    )
    log, locations = read_response_inputs(spark, data_dir)
    return history.upsert_responses(table, log, locations, "air", output_dir).rows


UPSERT_AIR_HISTORY_SQL = f"""
WITH {READINGS_SQL}, {DECODED_RESPONSES_SQL},
versions AS (
    SELECT *, true AS is_stored FROM newest_air
    UNION ALL BY NAME SELECT *, false AS is_stored FROM decoded WHERE feed = 'air'
)
SELECT {KEY_SQL}, {format_sql_list(AIR_MEASURES)}, fetched_at,
       CASE WHEN is_stored THEN 'kept'
            WHEN bool_or(is_stored) OVER (PARTITION BY {KEY_SQL}) THEN 'updated'
            ELSE 'inserted' END AS action
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY {KEY_SQL} ORDER BY fetched_at DESC, is_stored DESC, response_id DESC, position DESC
) = 1
"""


def roll_trailing_window(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = ROLL_DATE,
) -> DataFrame:
    """Apply two-year retention to the weather history and count kept and removed rows per city."""
    readings = read_table(spark, data_dir, "weather_readings")
    output_dir = output_dir or new_output_dir(spark, "weather-history")
    table = history.open_readings_table(spark, f"{output_dir}/history", "weather")
    if not table.exists():
        table.append(readings)
    history.apply_retention(table, DateRange.trailing(run_date))
    return history.summarize_retention_by_city(readings, table.read())


ROLL_TRAILING_WINDOW_SQL = f"""
WITH {READINGS_SQL},
marked AS (
    SELECT city, CASE WHEN timestamp_utc::DATE BETWEEN '2023-03-15' AND '2025-03-14'
                      THEN timestamp_utc END AS kept
    FROM weather
)
SELECT city, count(kept) AS n_kept, count(*) - count(kept) AS n_removed,
       min(kept) AS first_kept, max(kept) AS last_kept
FROM marked GROUP BY city
"""
