"""Profiling queries for the merged archive: shape, missing values, cities and distributions."""

from pyspark.sql import DataFrame, SparkSession

from airshed.operators import distributions, gaps, profiling, sketches
from airshed.plans.exploration import POLLUTANT_BINS, TARGET_BINS, TOP_VALUES, explore
from airshed.queries.duplicates import NEIGHBOURS
from airshed.queries.shared_sql import (
    ARCHIVE_SQL,
    NUMERIC_COLUMNS,
    PEARSON_SQL,
    SITE_SQL,
    SUMMARY_STATISTICS_SQL,
    format_sql_list,
    build_unpivot_sql,
)
from airshed.schema import (
    CITY,
    KEY,
    MEASURES,
    POLLUTANTS,
    ROW_ID,
    TARGET,
    numeric_columns,
)
from airshed.sources.tables import read_observations
from airshed.workspace import new_output_dir, overwrite_table


def explore_observations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    neighbours: tuple[str, str] = NEIGHBOURS,
) -> DataFrame:
    """Run the full exploratory analysis, write its tables and return its summary metrics."""
    output_dir = output_dir or new_output_dir(spark, "explore")
    return explore(read_observations(spark, data_dir), neighbours, output_dir).rows


EXPLORE_OBSERVATIONS_SQL = f"""
WITH {ARCHIVE_SQL},
summary AS (SELECT {SUMMARY_STATISTICS_SQL} FROM (SELECT us_aqi AS value FROM archive)),
cells AS (SELECT us_aqi, {build_unpivot_sql(MEASURES)} FROM archive),
correlations AS (
    SELECT column_name, {PEARSON_SQL} FROM cells AS pairs(x, column_name, y) GROUP BY column_name
),
shifted AS (
    SELECT step, us_aqi AS x, lag(us_aqi, step) OVER (PARTITION BY step ORDER BY row_id) AS y
    FROM (SELECT row_id, us_aqi, unnest([1, 3, 6, 12, 24]) AS step FROM archive)
),
autocorrelations AS (
    SELECT step, {PEARSON_SQL}
    FROM (SELECT unnest([1, 3, 6, 12, 24]) AS step) LEFT JOIN shifted USING (step) GROUP BY step
)
SELECT 'shape' AS section, 'rows' AS item, count(*)::DOUBLE AS value FROM archive
UNION ALL SELECT 'shape', 'cities', count(DISTINCT city) FROM archive
UNION ALL SELECT 'missing', column_name, count(*) - count(value) FROM cells GROUP BY column_name
UNION ALL SELECT 'aqi', unnest(['count', 'mean', 'std', 'min', 'median', 'max']),
                 unnest([n, mean, std, min_value, p50, max_value]) FROM summary
UNION ALL SELECT 'correlation', column_name, r FROM correlations WHERE column_name <> 'us_aqi'
UNION ALL SELECT 'city', city, avg(us_aqi) FROM archive GROUP BY 2
UNION ALL SELECT 'hour', hour(timestamp_utc)::VARCHAR, avg(us_aqi) FROM archive GROUP BY 2
UNION ALL SELECT 'month', month(timestamp_utc)::VARCHAR, avg(us_aqi) FROM archive GROUP BY 2
UNION ALL SELECT 'autocorrelation', step::VARCHAR, r FROM autocorrelations
"""


def preview_rows(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first `count` rows of the archive in file order."""
    return profiling.first_rows(read_observations(spark, data_dir), count)


PREVIEW_ROWS_SQL = f"WITH {ARCHIVE_SQL} SELECT * FROM archive ORDER BY row_id LIMIT 5"


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's row count and each column's position, type and missing-value count."""
    return profiling.column_profile(read_observations(spark, data_dir).drop(ROW_ID))


COLUMN_PROFILE_SQL = f"""
WITH {ARCHIVE_SQL},
counted AS (
    SELECT unnest({list(KEY + MEASURES)}) AS column_name, unnest(range(18))::INT AS position,
           count(*) AS n_rows,
           unnest([{format_sql_list(KEY + MEASURES, "count(*) - count({0})")}]) AS n_missing
    FROM archive
)
SELECT column_name, position,
       CASE position WHEN 0 THEN 'timestamp' WHEN 1 THEN 'string' ELSE 'double' END AS data_type,
       n_rows, n_missing,
       CASE WHEN n_missing > 0
            THEN row_number() OVER (ORDER BY n_missing DESC, column_name) END::INT AS missing_rank
FROM counted
"""


def missing_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of missing values for each city's incomplete measures."""
    return profiling.missing_by_group(read_observations(spark, data_dir))


MISSING_BY_CITY_SQL = f"""
WITH {ARCHIVE_SQL},
counted AS (
    SELECT city, column_name, count(*) AS n_rows, count(*) - count(value) AS n_missing
    FROM (SELECT city, {build_unpivot_sql(MEASURES)} FROM archive) GROUP BY ALL
)
SELECT *, n_missing / n_rows AS missing_share,
       (row_number() OVER (PARTITION BY city ORDER BY n_missing DESC, column_name))::INT AS rank
FROM counted WHERE n_missing > 0
"""


def city_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List cities in order of first appearance, with row count, site count and time range."""
    return profiling.cities_by_appearance(read_observations(spark, data_dir))


CITY_LIST_SQL = f"""
WITH {ARCHIVE_SQL}
SELECT city, row_number() OVER (ORDER BY min(row_id)) AS appearance, count(*) AS n_rows,
       count(DISTINCT (latitude, longitude)) AS n_sites,
       min(timestamp_utc) AS first_timestamp, max(timestamp_utc) AS last_timestamp
FROM archive GROUP BY city
"""


def site_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each site's hourly time series, which distort daily means and row-based lags."""
    return gaps.hourly_gaps(read_observations(spark, data_dir))


SITE_GAPS_SQL = f"""
WITH {ARCHIVE_SQL},
steps AS (
    SELECT {SITE_SQL}, timestamp_utc AS later,
           lag(timestamp_utc) OVER (PARTITION BY {SITE_SQL} ORDER BY timestamp_utc) AS earlier
    FROM archive
)
SELECT {SITE_SQL}, earlier + INTERVAL 1 HOUR AS gap_start, later - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', earlier, later) - 1 AS n_hours
FROM steps WHERE date_diff('hour', earlier, later) > 1
"""


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles per numeric column."""
    observations_df = read_observations(spark, data_dir)
    return distributions.describe(observations_df, numeric_columns(observations_df))


DESCRIBE_NUMERIC_SQL = f"""
WITH {ARCHIVE_SQL}
SELECT column_name, {SUMMARY_STATISTICS_SQL}
FROM (SELECT {build_unpivot_sql(NUMERIC_COLUMNS)} FROM archive) GROUP BY column_name
"""


def describe_aqi_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact AQI summary statistics per city."""
    summary_df = distributions.describe(
        read_observations(spark, data_dir), [TARGET], [CITY]
    )
    return summary_df.drop("column_name")


DESCRIBE_AQI_BY_CITY_SQL = f"""
WITH {ARCHIVE_SQL}
SELECT city, {SUMMARY_STATISTICS_SQL} FROM (SELECT city, us_aqi AS value FROM archive) GROUP BY city
"""


def aqi_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each AQI value."""
    return distributions.value_counts(read_observations(spark, data_dir), TARGET)


AQI_VALUE_COUNTS_SQL = f"""
WITH {ARCHIVE_SQL} SELECT us_aqi, count(*) AS n FROM archive WHERE us_aqi IS NOT NULL GROUP BY ALL
"""


def top_aqi_values(
    spark: SparkSession, data_dir: str, top: int = TOP_VALUES
) -> DataFrame:
    """Return the most frequent AQI values."""
    return distributions.top_values(read_observations(spark, data_dir), TARGET, top)


TOP_AQI_VALUES_SQL = f"""
WITH {ARCHIVE_SQL}
SELECT (row_number() OVER (ORDER BY count(*) DESC, us_aqi))::INT AS rank, us_aqi, count(*) AS n
FROM archive WHERE us_aqi IS NOT NULL GROUP BY us_aqi QUALIFY rank <= 20
"""


def aqi_histogram(
    spark: SparkSession, data_dir: str, n_bins: int = TARGET_BINS
) -> DataFrame:
    """Compute an AQI histogram with equal-width bins."""
    histogram_df = distributions.histograms(
        read_observations(spark, data_dir), [TARGET], n_bins
    )
    return histogram_df.drop("column_name")


# Expects a `cells` table with columns `n_bins`, `column_name` and `value`.
EQUAL_WIDTH_BINS_SQL = """
ranges AS (
    SELECT column_name, n_bins, if(min(value) = max(value), 0.5, 0) AS margin,
           min(value) - margin AS low, max(value) + margin AS high
    FROM cells WHERE value IS NOT NULL GROUP BY column_name, n_bins
),
edges AS (
    SELECT column_name, bin, bin = n_bins - 1 AS is_last,
           low + bin * ((high - low) / n_bins) AS lower_edge,
           if(is_last, high, low + (bin + 1) * ((high - low) / n_bins)) AS upper_edge
    FROM (SELECT *, unnest(range(n_bins))::INT AS bin FROM ranges)
),
bins AS (
    SELECT column_name, bin, lower_edge, upper_edge,
           count(*) FILTER (value >= lower_edge AND (value < upper_edge OR is_last)) AS n
    FROM edges JOIN cells USING (column_name) GROUP BY ALL
)"""

AQI_HISTOGRAM_SQL = f"""
WITH {ARCHIVE_SQL}, cells AS (SELECT 40 AS n_bins, {build_unpivot_sql([TARGET])} FROM archive),
{EQUAL_WIDTH_BINS_SQL}
SELECT * EXCLUDE (column_name) FROM bins
"""


def pollutant_histograms(
    spark: SparkSession, data_dir: str, n_bins: int = POLLUTANT_BINS
) -> DataFrame:
    """Compute a histogram for each pollutant, with equal-width bins over its own range."""
    return distributions.histograms(
        read_observations(spark, data_dir), POLLUTANTS, n_bins
    )


POLLUTANT_HISTOGRAMS_SQL = f"""
WITH {ARCHIVE_SQL}, cells AS (SELECT 30 AS n_bins, {build_unpivot_sql(POLLUTANTS)} FROM archive),
{EQUAL_WIDTH_BINS_SQL}
SELECT * FROM bins
"""


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of every numeric column in one pass with bounded memory."""
    observations_df = read_observations(spark, data_dir)
    return sketches.approximate_quartiles(
        observations_df, numeric_columns(observations_df)
    )


def approx_aqi_quartile_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an AQI sketch per city and month, then roll them up into approximate quartiles."""
    path = f"{output_dir or new_output_dir(spark, 'aqi-sketches')}/monthly_sketches"
    sketch_table = overwrite_table(
        sketches.monthly_sketches(read_observations(spark, data_dir)), path
    )
    return sketches.quartile_rollup(sketch_table.rows)
