"""Join the stored air and weather readings and run data quality checks on the join."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from airshed.operators import merging, sketches
from airshed.operators.joins import union_all
from airshed.queries.inputs import read_feed_readings
from airshed.queries.shared_sql import (
    DAILY_MEANS_SQL,
    KEY_SQL,
    READINGS_SQL,
    format_sql_list,
)
from airshed.schema import AIR_MEASURES, DATASET_MEASURES, MEASURES, WEATHER_MEASURES
from airshed.workspace import new_output_dir, overwrite_table


def merge_air_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the air and weather readings on hour and site, keeping duplicates."""
    return merging.merge_feeds(**read_feed_readings(spark, data_dir))


MERGE_AIR_WEATHER_SQL = f"""
WITH {READINGS_SQL}
SELECT {KEY_SQL}, {format_sql_list(MEASURES)} FROM air JOIN weather USING ({KEY_SQL})
"""


def merge_latest_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each feed's latest reading per hour and site, and write the combined table."""
    merged_df = merging.merge_latest(**read_feed_readings(spark, data_dir))
    return overwrite_table(
        merged_df, f"{output_dir or new_output_dir(spark, 'merge')}/combined"
    ).rows


MERGE_LATEST_READINGS_SQL = f"""
WITH {READINGS_SQL}
SELECT {KEY_SQL}, {format_sql_list(MEASURES)},
       a.fetched_at AS air_fetched_at, w.fetched_at AS weather_fetched_at
FROM newest_air a JOIN newest_weather w USING ({KEY_SQL})
"""


def merge_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and columns of both feeds and their join without running the full join."""
    return merging.merge_shapes(**read_feed_readings(spark, data_dir))


MERGE_SHAPES_SQL = f"""
SELECT 'air' AS dataset, count(*) AS n_rows, 11 AS n_columns FROM air_readings
UNION ALL SELECT 'weather', count(*), 11 FROM weather_readings
UNION ALL SELECT 'combined', count(*), 18 FROM air_readings JOIN weather_readings USING ({KEY_SQL})
"""


def merge_coverage_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report matched readings, unmatched readings and join fan-out per city."""
    return merging.merge_coverage(**read_feed_readings(spark, data_dir))


MERGE_COVERAGE_BY_CITY_SQL = f"""
WITH {READINGS_SQL}
SELECT city, count(DISTINCT a) AS n_air, count(DISTINCT w) AS n_weather, count(a + w) AS n_merged,
       count(DISTINCT ({KEY_SQL})) FILTER (a + w IS NOT NULL) AS n_matched_keys,
       count(*) FILTER (w IS NULL) AS n_air_only, count(*) FILTER (a IS NULL) AS n_weather_only
FROM (SELECT {KEY_SQL}, row_number() OVER () AS a FROM air)
FULL JOIN (SELECT {KEY_SQL}, row_number() OVER () AS w FROM weather) USING ({KEY_SQL})
GROUP BY city
"""


def repeated_reading_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys that cause join fan-out, distinguishing repeats from revised values."""
    return union_all(
        merging.repeated_keys(df, DATASET_MEASURES[feed]).select(
            lit(feed).alias("feed"), "*"
        )
        for feed, df in read_feed_readings(spark, data_dir).items()
    )


REPEATED_READING_KEYS_SQL = f"""
WITH {READINGS_SQL},
both_feeds AS (
    SELECT 'air' AS feed, {KEY_SQL}, fetched_at, [{format_sql_list(AIR_MEASURES)}] AS version FROM air
    UNION ALL SELECT 'weather', {KEY_SQL}, fetched_at, [{format_sql_list(WEATHER_MEASURES)}] FROM weather
)
SELECT feed, {KEY_SQL}, count(*) AS n_rows, count(DISTINCT fetched_at) AS n_fetches,
       count(DISTINCT version) AS n_versions,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM both_feeds GROUP BY ALL HAVING count(*) > 1
"""


def daily_aqi_from_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mean AQI per city over the hours that have both air and weather readings."""
    return merging.merged_daily_means(**read_feed_readings(spark, data_dir))


DAILY_AQI_FROM_READINGS_SQL = f"""
WITH {READINGS_SQL},
hours AS (SELECT city, timestamp_utc, us_aqi FROM air JOIN weather USING ({KEY_SQL}))
{DAILY_MEANS_SQL}
"""


def approx_monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of cities, sites and site-hours per feed and month."""
    return union_all(
        sketches.monthly_coverage(df).select(lit(feed).alias("feed"), "*")
        for feed, df in read_feed_readings(spark, data_dir).items()
    )
