"""AQI correlation with other columns and lagged weather, and AQI autocorrelation."""

from pyspark.sql import DataFrame, SparkSession

from airshed.operators import correlation
from airshed.queries.shared_sql import (
    ARCHIVE_SQL,
    KEY_SQL,
    NUMERIC_COLUMNS,
    PEARSON_SQL,
    SITE_SQL,
    build_unpivot_sql,
)
from airshed.schema import (
    CITY,
    COORDINATES,
    PREDICTORS,
    SITE,
    TARGET,
    WEATHER_MEASURES,
    numeric_columns,
)
from airshed.sources.tables import read_observations


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of every pair of numeric columns."""
    observations = read_observations(spark, data_dir)
    return correlation.correlation_matrix(observations, numeric_columns(observations))


CORRELATION_MATRIX_SQL = f"""
WITH {ARCHIVE_SQL}, cells AS (SELECT row_id, {build_unpivot_sql(NUMERIC_COLUMNS)} FROM archive)
SELECT col_a, col_b, {PEARSON_SQL}
FROM cells a(row_id, col_a, x) JOIN cells b(row_id, col_b, y) USING (row_id) GROUP BY col_a, col_b
"""


def aqi_correlation_signed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank numeric columns by signed correlation with AQI."""
    observations = read_observations(spark, data_dir)
    return correlation.signed_ranking(
        correlation.correlation_with(observations, numeric_columns(observations))
    )


AQI_CORRELATION_SIGNED_SQL = f"""
WITH {ARCHIVE_SQL}, pairs(x, column_name, y) AS (SELECT us_aqi, {build_unpivot_sql(NUMERIC_COLUMNS)} FROM archive)
SELECT *, (row_number() OVER (ORDER BY round(r, 9) DESC NULLS LAST, column_name))::INT AS rank
FROM (SELECT column_name, {PEARSON_SQL} FROM pairs GROUP BY column_name)
"""


def aqi_correlation_absolute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank candidate features, including hour and month, by absolute correlation with AQI."""
    observations = read_observations(spark, data_dir)
    return correlation.rank_features(observations, numeric_columns(observations))


AQI_CORRELATION_ABSOLUTE_SQL = f"""
WITH {ARCHIVE_SQL},
pairs(x, column_name, y) AS (
    SELECT us_aqi, {build_unpivot_sql([*COORDINATES, *PREDICTORS, "hour", "month"])}
    FROM (SELECT *, hour(timestamp_utc) AS hour, month(timestamp_utc) AS month FROM archive)
)
SELECT column_name, abs(r) AS abs_r,
       (row_number() OVER (ORDER BY round(abs(r), 9) DESC NULLS LAST, column_name))::INT AS rank
FROM (SELECT column_name, {PEARSON_SQL} FROM pairs GROUP BY column_name)
"""


def aqi_correlation_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each pollutant and weather measure with AQI, per city."""
    return correlation.correlation_with(
        read_observations(spark, data_dir), PREDICTORS, by=[CITY]
    )


AQI_CORRELATION_BY_CITY_SQL = f"""
WITH {ARCHIVE_SQL},
pairs(city, x, column_name, y) AS (SELECT city, us_aqi, {build_unpivot_sql(PREDICTORS)} FROM archive)
SELECT city, column_name, {PEARSON_SQL} FROM pairs GROUP BY city, column_name
"""


def aqi_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AQI autocorrelation at lags of 1, 3, 6, 12 and 24 rows, in file order."""
    return correlation.row_autocorrelation(read_observations(spark, data_dir))


AQI_AUTOCORRELATION_SQL = f"""
WITH {ARCHIVE_SQL},
pairs AS (
    SELECT lag, us_aqi AS x, lag(us_aqi, lag) OVER (PARTITION BY lag ORDER BY row_id) AS y
    FROM (SELECT row_id, us_aqi, unnest([1, 3, 6, 12, 24]) AS lag FROM archive)
)
SELECT lag, {PEARSON_SQL} FROM pairs GROUP BY lag
"""


def city_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row-based AQI autocorrelation per city, so lags never cross city boundaries."""
    return correlation.row_autocorrelation(
        read_observations(spark, data_dir), by=[CITY]
    )


CITY_AUTOCORRELATION_SQL = f"""
WITH {ARCHIVE_SQL},
pairs AS (
    SELECT *, us_aqi AS x, lag(us_aqi, lag) OVER (PARTITION BY city, lag ORDER BY row_id) AS y
    FROM (SELECT city, row_id, us_aqi, unnest([1, 3, 6, 12, 24]) AS lag FROM archive)
)
SELECT city, lag, {PEARSON_SQL} FROM pairs GROUP BY city, lag
"""


def site_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AQI autocorrelation per site at lags of 1, 3, 6, 12 and 24 hours."""
    observations = read_observations(spark, data_dir)
    return correlation.hourly_lag_correlation(observations, [TARGET], by=SITE).drop(
        "column_name"
    )


SITE_AUTOCORRELATION_SQL = f"""
WITH {ARCHIVE_SQL},
hours AS (SELECT DISTINCT ON ({KEY_SQL}) * FROM archive ORDER BY row_id DESC),
looking_back AS (
    SELECT timestamp_utc - to_hours(lag_hours) AS timestamp_utc, {SITE_SQL}, lag_hours, us_aqi AS x
    FROM (SELECT *, unnest([1, 3, 6, 12, 24]) AS lag_hours FROM hours)
)
SELECT {SITE_SQL}, lag_hours, {PEARSON_SQL}
FROM looking_back LEFT JOIN (SELECT {KEY_SQL}, us_aqi AS y FROM hours) USING ({KEY_SQL})
GROUP BY {SITE_SQL}, lag_hours
"""


def lagged_weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of AQI with each weather measure lagged by up to 24 hours."""
    observations = read_observations(spark, data_dir)
    return correlation.hourly_lag_correlation(
        observations, WEATHER_MEASURES, (0, *correlation.LAGS)
    )


LAGGED_WEATHER_CORRELATION_SQL = f"""
WITH {ARCHIVE_SQL},
hours AS (SELECT DISTINCT ON ({KEY_SQL}) * FROM archive ORDER BY row_id DESC),
cells({KEY_SQL}, us_aqi, column_name, y) AS (
    SELECT {KEY_SQL}, us_aqi, {build_unpivot_sql(WEATHER_MEASURES)} FROM hours
),
looking_back AS (
    SELECT timestamp_utc - to_hours(lag_hours) AS timestamp_utc, {SITE_SQL}, column_name, lag_hours,
           us_aqi AS x
    FROM (SELECT *, unnest([0, 1, 3, 6, 12, 24]) AS lag_hours FROM cells)
)
SELECT column_name, lag_hours, {PEARSON_SQL}
FROM looking_back LEFT JOIN cells USING ({KEY_SQL}, column_name) GROUP BY column_name, lag_hours
"""
