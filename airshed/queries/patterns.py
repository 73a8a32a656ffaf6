"""Daily, hourly and seasonal AQI patterns."""

from pyspark.sql import DataFrame, SparkSession

from airshed.models.clustering import cluster_cycles, daily_cycles
from airshed.operators import seasonality
from airshed.queries.shared_sql import (
    ARCHIVE_SQL,
    DAILY_MEANS_SQL,
    format_sql_list,
    build_unpivot_sql,
)
from airshed.schema import CITY
from airshed.sources.tables import read_observations
from airshed.workspace import new_output_dir, overwrite_table


def daily_aqi_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mean AQI per city, including days with no data."""
    return seasonality.daily_means(read_observations(spark, data_dir))


DAILY_AQI_BY_CITY_SQL = (
    f"WITH {ARCHIVE_SQL}, hours AS (SELECT * FROM archive) {DAILY_MEANS_SQL}"
)


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean AQI, PM2.5, ozone and wind speed by hour of day."""
    return seasonality.hourly_means(read_observations(spark, data_dir))


HOURLY_PROFILE_SQL = f"""
WITH {ARCHIVE_SQL}
SELECT hour(timestamp_utc)::INT AS hour, count(*) AS n_rows,
       {format_sql_list(seasonality.CYCLE_MEASURES, "avg({0}) AS mean_{0}")}
FROM archive GROUP BY ALL
"""


def city_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean AQI, PM2.5, ozone and wind speed by city and hour of day."""
    return seasonality.hourly_means(read_observations(spark, data_dir), by=[CITY])


CITY_HOURLY_PROFILE_SQL = f"""
WITH {ARCHIVE_SQL}
SELECT city, hour(timestamp_utc)::INT AS hour, count(*) AS n_rows,
       {format_sql_list(seasonality.CYCLE_MEASURES, "avg({0}) AS mean_{0}")}
FROM archive GROUP BY ALL
"""


def monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean AQI by month of year."""
    return seasonality.monthly_means(read_observations(spark, data_dir))


MONTHLY_PROFILE_SQL = f"""
WITH {ARCHIVE_SQL}
SELECT month(timestamp_utc)::INT AS month, avg(us_aqi) AS mean_us_aqi, count(us_aqi) AS n_obs
FROM archive GROUP BY ALL
"""


def city_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's peak AQI hour with its peak hours for PM2.5, ozone and wind speed."""
    return seasonality.peak_hours(read_observations(spark, data_dir))


CITY_PEAK_HOURS_SQL = f"""
WITH {ARCHIVE_SQL},
means AS (
    SELECT city, column_name, hour(timestamp_utc)::INT AS hour, avg(value) AS mean
    FROM (SELECT city, timestamp_utc, {build_unpivot_sql(seasonality.CYCLE_MEASURES)} FROM archive)
    GROUP BY ALL
),
peaks AS (
    SELECT city, column_name, min(hour) AS peak_hour, peak_mean
    FROM (SELECT *, max(mean) OVER (PARTITION BY city, column_name) AS peak_mean FROM means)
    WHERE peak_mean - mean <= 1e-9 * abs(peak_mean) GROUP BY ALL
)
SELECT own.*, 12 - abs(12 - abs(own.peak_hour - aqi.peak_hour)) AS hours_from_aqi_peak
FROM peaks own LEFT JOIN peaks aqi ON aqi.city = own.city AND aqi.column_name = 'us_aqi'
"""


def worst_cities_by_month(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the `top` cities with the highest mean AQI in each calendar month."""
    return seasonality.top_cities_by_month(read_observations(spark, data_dir), top)


WORST_CITIES_BY_MONTH_SQL = f"""
WITH {ARCHIVE_SQL},
means AS (
    SELECT date_trunc('month', timestamp_utc)::DATE AS month_start, city,
           avg(us_aqi) AS mean_us_aqi, count(*) AS n_obs
    FROM archive WHERE us_aqi IS NOT NULL GROUP BY ALL
)
SELECT month_start, city, (row_number() OVER worst_first)::INT AS rank, mean_us_aqi, n_obs
FROM means
WINDOW worst_first AS (PARTITION BY month_start ORDER BY round(mean_us_aqi, 9) DESC, city)
QUALIFY rank <= 10
"""


def city_profile_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 4
) -> DataFrame:
    """Cluster cities by the shape of their daily cycle and write the cluster centres."""
    clusters = cluster_cycles(daily_cycles(read_observations(spark, data_dir)), k)
    overwrite_table(
        clusters.centres, f"{output_dir or new_output_dir(spark, 'clusters')}/centres"
    )
    return clusters.cities
