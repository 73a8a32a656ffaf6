"""Streaming jobs that process all available input in a data directory.

When rerun with the same `output_dir`, each job resumes and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from airshed.models.base import PREDICTION
from airshed.models.deployment import Scorer
from airshed.operators.joins import union_all
from airshed.queries.inputs import save_ridge_model
from airshed.queries.shared_sql import (
    ARCHIVE_SQL,
    DECODED_RESPONSES_SQL,
    KEY_SQL,
    READINGS_SQL,
    format_sql_list,
)
from airshed.schema import FEEDS, KEY, MEASURES, ROW_ID, WEATHER_MEASURES
from airshed.sources.tables import read_table, stream_table
from airshed.streaming import loading, monitoring, readings
from airshed.workspace import new_output_dir


def stream_ingest_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally decode API responses and return the hourly air and weather readings."""
    job = loading.ingest_responses(
        stream_table(spark, data_dir, "api_responses"),
        read_table(spark, data_dir, "locations"),
        output_dir or new_output_dir(spark, "stream-ingest"),
    ).catch_up()
    readings_df = union_all(job.read(feed) for feed in FEEDS)
    return readings_df.select("response_id", "position", "feed", *KEY, *MEASURES)


STREAM_INGEST_RESPONSES_SQL = f"""
WITH {DECODED_RESPONSES_SQL} SELECT * EXCLUDE (fetched_at) FROM decoded
"""


def stream_fetch_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily counts of successful, failed and unanswered API requests per feed."""
    responses_df = stream_table(spark, data_dir, "api_responses")
    job = monitoring.maintain_fetch_status_counts(
        responses_df, output_dir or new_output_dir(spark, "stream-status")
    )
    return job.catch_up().read("statuses")


STREAM_FETCH_STATUS_SQL = """
SELECT feed, fetched::DATE AS fetch_date, count(*) AS n_responses,
       count(*) FILTER (http_status = 200) AS n_ok, count(*) FILTER (http_status <> 200) AS n_error,
       count(*) - count(http_status) AS n_no_answer,
       max(fetched) FILTER (http_status = 200) AS last_ok_at
FROM (SELECT *, make_timestamp(epoch_us(fetched_at)) AS fetched FROM api_responses) GROUP BY ALL
"""


def stream_merge_air_weather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join all air and weather fetches for the same site and hour, regardless of arrival order."""
    air_df, weather_df = (
        stream_table(spark, data_dir, f"{feed}_readings") for feed in FEEDS
    )
    job = readings.join_reading_streams(
        air_df, weather_df, output_dir or new_output_dir(spark, "stream-merge")
    )
    combined_df = job.catch_up().read("combined")
    return combined_df.select(*KEY, "air_fetched_at", "weather_fetched_at", *MEASURES)


STREAM_MERGE_AIR_WEATHER_SQL = f"""
WITH {READINGS_SQL}
SELECT DISTINCT {KEY_SQL}, air.fetched_at AS air_fetched_at,
       weather.fetched_at AS weather_fetched_at, {format_sql_list(MEASURES)}
FROM air JOIN weather USING ({KEY_SQL})
"""


def stream_upsert_weather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming weather readings and return the latest record per site and hour."""
    weather_df = stream_table(spark, data_dir, "weather_readings")
    output_dir = output_dir or new_output_dir(spark, "stream-weather")
    return (
        readings.upsert_latest_readings(weather_df, WEATHER_MEASURES, output_dir)
        .catch_up()
        .read("latest")
    )


STREAM_UPSERT_WEATHER_SQL = f"WITH {READINGS_SQL} SELECT * FROM newest_weather"


def stream_daily_aqi(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each city's daily mean AQI as late and revised readings arrive."""
    air_df = stream_table(spark, data_dir, "air_readings")
    job = readings.maintain_daily_means(
        air_df, output_dir or new_output_dir(spark, "stream-daily")
    )
    return job.catch_up().read("daily")


STREAM_DAILY_AQI_SQL = f"""
WITH {READINGS_SQL}
SELECT city, timestamp_utc::DATE AS obs_date, avg(us_aqi) AS mean_us_aqi, count(us_aqi) AS n_obs
FROM newest_air GROUP BY ALL
"""


def stream_city_hourly_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running AQI statistics by city and hour of day."""
    observations_df = stream_table(spark, data_dir, "observations")
    output_dir = output_dir or new_output_dir(spark, "stream-profile")
    return (
        monitoring.maintain_hourly_statistics(observations_df, output_dir)
        .catch_up()
        .read("profile")
    )


STREAM_CITY_HOURLY_PROFILE_SQL = f"""
WITH {ARCHIVE_SQL}
SELECT city, hour(timestamp_utc)::INT AS hour, count(us_aqi) AS n_obs,
       count(*) - count(us_aqi) AS n_missing, avg(us_aqi) AS mean_us_aqi,
       stddev_samp(us_aqi) AS std_us_aqi, min(us_aqi) AS min_us_aqi, max(us_aqi) AS max_us_aqi
FROM archive GROUP BY ALL
"""


def stream_score_aqi(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming observations with the ridge model, reusing the saved model on restart."""
    output_dir = output_dir or new_output_dir(spark, "stream-score")
    model_dir = f"{output_dir}/model"
    if not Scorer.is_saved(spark, model_dir):
        save_ridge_model(spark, data_dir, model_dir)
    observations_df = stream_table(spark, data_dir, "observations")
    job = loading.score_observations(observations_df, model_dir, output_dir)
    return job.catch_up().read("predictions").select(ROW_ID, PREDICTION)
