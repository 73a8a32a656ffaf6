"""Detect cities with duplicate or near-duplicate air quality series."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from airshed.operators import equality, similarity
from airshed.operators.similarity import SIMILARITY_THRESHOLD
from airshed.queries.shared_sql import ARCHIVE_SQL, build_unpivot_sql
from airshed.schema import WEATHER_MEASURES
from airshed.sources.tables import read_observations
from airshed.workspace import new_output_dir, overwrite_table

METROPOLIS = "Marovesh"
NEIGHBOURS = ("Ildrava", "Ruskandel")


def city_series(
    spark: SparkSession, data_dir: str, city: str = METROPOLIS
) -> DataFrame:
    """Return one city's air quality series, reindexed in file order."""
    return equality.city_series(read_observations(spark, data_dir), city)


CITY_SERIES_SQL = f"""
WITH {ARCHIVE_SQL}
SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS position, timestamp_utc, us_aqi, pm2_5, o3
FROM archive WHERE city = '{METROPOLIS}'
"""


def city_pair_air_equal(
    spark: SparkSession, data_dir: str, neighbours: tuple[str, str] = NEIGHBOURS
) -> DataFrame:
    """Check whether two neighbouring cities have identical air quality series."""
    return equality.compare_series(read_observations(spark, data_dir), *neighbours)


NUMBERED_SERIES_SQL = f"""{ARCHIVE_SQL},
series AS (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY row_id) AS place,
           [epoch(timestamp_utc), us_aqi, pm2_5, o3] AS reading
    FROM archive
),
weather_cells AS (SELECT city, place, {build_unpivot_sql(WEATHER_MEASURES)} FROM series)"""

CITY_PAIR_AIR_EQUAL_SQL = f"""
WITH {NUMBERED_SERIES_SQL}
SELECT count(a.city) AS n_a, count(b.city) AS n_b,
       count(*) FILTER (a.reading IS DISTINCT FROM b.reading) AS n_mismatch,
       n_mismatch = 0 AS is_equal
FROM (SELECT * FROM series WHERE city = '{NEIGHBOURS[0]}') a
FULL JOIN (SELECT * FROM series WHERE city = '{NEIGHBOURS[1]}') b USING (place)
"""


def city_pair_weather_equal(
    spark: SparkSession, data_dir: str, neighbours: tuple[str, str] = NEIGHBOURS
) -> DataFrame:
    """Check whether two neighbouring cities have identical values, per weather measure."""
    observations = read_observations(spark, data_dir)
    return equality.compare_columns(observations, *neighbours, WEATHER_MEASURES)


CITY_PAIR_WEATHER_EQUAL_SQL = f"""
WITH {NUMBERED_SERIES_SQL},
mismatches AS (
    SELECT column_name, place
    FROM (SELECT * FROM weather_cells WHERE city = '{NEIGHBOURS[0]}') a
    FULL JOIN (SELECT * FROM weather_cells WHERE city = '{NEIGHBOURS[1]}') b
        USING (column_name, place)
    WHERE a.city IS NULL OR b.city IS NULL OR a.value IS DISTINCT FROM b.value
)
SELECT column_name, count(place) AS n_mismatch, count(place) = 0 AS is_equal
FROM (SELECT unnest({list(WEATHER_MEASURES)}) AS column_name)
LEFT JOIN mismatches USING (column_name) GROUP BY column_name
"""


def drop_duplicate_cities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group cities with identical air series and write the observations of one city per group."""
    observations = read_observations(spark, data_dir)
    duplicates = equality.find_duplicate_cities(observations)
    path = f"{output_dir or new_output_dir(spark, 'distinct-cities')}/observations"
    overwrite_table(equality.without_copies(observations, duplicates), path)
    return duplicates.rows


IDENTICAL_SERIES_SQL = f"""{NUMBERED_SERIES_SQL},
identical AS (
    SELECT city, min(city) OVER alike AS kept_city, count(*) OVER alike AS group_size,
           len(readings) AS n_rows
    FROM (SELECT city, list(reading ORDER BY place) AS readings FROM series GROUP BY city)
    WINDOW alike AS (PARTITION BY readings)
)"""

DROP_DUPLICATE_CITIES_SQL = f"""
WITH {IDENTICAL_SERIES_SQL}
SELECT city, kept_city, city = kept_city AS is_kept, group_size, n_rows FROM identical
"""


def duplicate_city_weather_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the weather of each city with a duplicate air series against the retained city's."""
    observations = read_observations(spark, data_dir)
    duplicates = equality.find_duplicate_cities(observations)
    return equality.compare_duplicates(observations, duplicates, WEATHER_MEASURES)


DUPLICATE_CITY_WEATHER_DIFFERENCES_SQL = f"""
WITH {IDENTICAL_SERIES_SQL},
compared AS (
    SELECT *, first(value) OVER (PARTITION BY kept_city, column_name, place ORDER BY city) AS kept
    FROM identical JOIN weather_cells USING (city)
)
SELECT city, column_name, kept_city, n_rows,
       count(*) FILTER (value IS DISTINCT FROM kept) AS n_mismatch,
       avg(abs(value - kept)) AS mean_abs_difference
FROM compared WHERE city <> kept_city GROUP BY ALL
"""


def near_duplicate_city_pairs(
    spark: SparkSession,
    data_dir: str,
    threshold: Fraction | float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Find all city pairs whose air readings have a Jaccard similarity of at least `threshold`."""
    return similarity.similar_pairs(read_observations(spark, data_dir), threshold)


SIMILAR_SETS_SQL = f"""{ARCHIVE_SQL},
sets AS (
    SELECT *, count(*) OVER (PARTITION BY city) AS size
    FROM (SELECT DISTINCT city, timestamp_utc, us_aqi, pm2_5, o3 FROM archive)
    WHERE us_aqi + pm2_5 + o3 IS NOT NULL
),
links AS (
    SELECT a.city AS city_a, b.city AS city_b, count(*) AS n_shared,
           a.size + b.size - count(*) AS n_union
    FROM sets a JOIN sets b USING (timestamp_utc, us_aqi, pm2_5, o3)
    GROUP BY a.city, b.city, a.size, b.size HAVING 5 * n_shared >= 4 * n_union
)"""

NEAR_DUPLICATE_CITY_PAIRS_SQL = f"""
WITH {SIMILAR_SETS_SQL}
SELECT *, n_shared / n_union AS similarity FROM links WHERE city_a < city_b
"""


def near_duplicate_city_groups(
    spark: SparkSession,
    data_dir: str,
    threshold: Fraction | float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Group near-duplicate cities into connected components.

    Returns each city with its component's size and alphabetically first city.
    """
    return similarity.similar_groups(read_observations(spark, data_dir), threshold)


NEAR_DUPLICATE_CITY_GROUPS_SQL = f"""
WITH RECURSIVE {SIMILAR_SETS_SQL},
reachable(city, other) AS (
    SELECT city, city FROM archive
    UNION SELECT city, city_b FROM reachable JOIN links ON city_a = other
)
SELECT city, min(other) AS representative, count(*) AS group_size FROM reachable GROUP BY city
"""
