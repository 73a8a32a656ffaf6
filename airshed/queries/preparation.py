"""Model preparation queries: city encoding, chronological split, shift and baseline metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from airshed.models import evaluation
from airshed.models.encoding import CITY_CODE, fit_city_codes, with_city_codes
from airshed.plans.preprocessing import preprocess
from airshed.plans.refresh import refresh
from airshed.queries.inputs import read_response_inputs
from airshed.queries.shared_sql import (
    CHRONOLOGICAL_SPLIT_SQL,
    DECODED_RESPONSES_SQL,
    KEY_SQL,
    SITE_SQL,
    format_sql_list,
    build_unpivot_sql,
)
from airshed.schema import CITY, MEASURES, PREDICTORS, ROW_ID, TARGET
from airshed.sources.tables import read_observations, read_table, table_path
from airshed.workspace import new_output_dir, overwrite_table


def preprocess_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the train and test sets and return each row's position, split, features and target."""
    output_dir = output_dir or new_output_dir(spark, "preprocess")
    splits_df = preprocess(spark, table_path(data_dir, "observations"), output_dir).rows
    return splits_df.select(ROW_ID, "position", "split", "features.*", TARGET)


PREPROCESS_OBSERVATIONS_SQL = f"""
WITH {CHRONOLOGICAL_SPLIT_SQL}
SELECT row_id, position, if(is_train, 'train', 'test') AS split,
       (dense_rank() OVER (ORDER BY city) - 1)::INT AS city_code, latitude, longitude,
       {format_sql_list(PREDICTORS)}, hour(timestamp_utc)::INT AS hour, day(timestamp_utc)::INT AS day,
       (isodow(timestamp_utc) - 1)::INT AS day_of_week, month(timestamp_utc)::INT AS month, us_aqi
FROM split_rows
"""


def refresh_end_to_end(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the train and test sets from raw API responses and return a per-city summary."""
    output_dir = output_dir or new_output_dir(spark, "refresh")
    return refresh(*read_response_inputs(spark, data_dir), output_dir).rows


REFRESH_END_TO_END_SQL = f"""
WITH {DECODED_RESPONSES_SQL},
pairs AS (
    SELECT city, a.us_aqi,
           row_number() OVER (ORDER BY timestamp_utc, city) <= count(*) OVER () * 4 // 5 AS is_train
    FROM decoded a JOIN decoded w USING ({KEY_SQL}) WHERE a.feed = 'air' AND w.feed = 'weather'
)
SELECT city, (row_number() OVER (ORDER BY city) - 1)::INT AS city_code,
       count(*) FILTER (is_train) AS n_train, count(*) FILTER (NOT is_train) AS n_test,
       avg(us_aqi) AS mean_us_aqi
FROM pairs GROUP BY city
"""


def encode_cities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the archive's city codes and apply them to the air readings. Unseen cities get null."""
    observations_df = read_observations(spark, data_dir)
    path = f"{output_dir or new_output_dir(spark, 'encode')}/city_codes"
    city_codes = overwrite_table(fit_city_codes(observations_df).rows, path)
    observation_counts_df = observations_df.groupBy(CITY).agg(
        count("*").alias("n_observations")
    )
    readings_df = read_table(spark, data_dir, "air_readings")
    reading_counts_df = readings_df.groupBy(CITY).agg(count("*").alias("n_readings"))
    encoded_df = with_city_codes(
        observation_counts_df.join(reading_counts_df, CITY, "full").fillna(0),
        city_codes,
    )
    return encoded_df.select(CITY, CITY_CODE, "n_observations", "n_readings")


ENCODE_CITIES_SQL = """
SELECT city, city_code, coalesce(known.n, 0) AS n_observations, coalesce(arrived.n, 0) AS n_readings
FROM (
    SELECT city, (row_number() OVER (ORDER BY city) - 1)::INT AS city_code, count(*) AS n
    FROM observations GROUP BY city
) known
FULL JOIN (SELECT city, count(*) AS n FROM air_readings GROUP BY city) arrived USING (city)
"""


def train_test_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each measure's mean and standard deviation between the train and test sets."""
    return evaluation.split_shift(read_observations(spark, data_dir))


TRAIN_TEST_SHIFT_SQL = f"""
WITH {CHRONOLOGICAL_SPLIT_SQL},
sides AS (
    SELECT column_name, if(is_train, value, NULL) AS train, if(is_train, NULL, value) AS test
    FROM (SELECT is_train, {build_unpivot_sql(MEASURES)} FROM split_rows)
)
SELECT column_name, count(train) AS n_train, count(test) AS n_test,
       avg(train) AS mean_train, avg(test) AS mean_test,
       stddev_samp(train) AS std_train, stddev_samp(test) AS std_test
FROM sides GROUP BY column_name
"""


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test-set error metrics for the naive baselines a trained model should outperform."""
    return evaluation.naive_baselines(read_observations(spark, data_dir))


BASELINE_METRICS_SQL = f"""
WITH {CHRONOLOGICAL_SPLIT_SQL},
baselines(baseline, lag) AS (
    VALUES ('train_mean', NULL), ('previous_hour', 1), ('previous_day', 24)
),
test AS (SELECT * FROM split_rows WHERE NOT is_train AND us_aqi IS NOT NULL),
carried AS (
    SELECT baseline, timestamp_utc + to_hours(lag) AS timestamp_utc, {SITE_SQL},
           avg(us_aqi) AS estimate
    FROM split_rows, baselines GROUP BY ALL
),
estimates AS (
    SELECT baseline, us_aqi, estimate FROM test JOIN carried USING ({KEY_SQL})
    UNION ALL
    SELECT 'train_mean', us_aqi, (SELECT avg(us_aqi) FROM split_rows WHERE is_train) FROM test
),
errors AS (SELECT *, estimate - us_aqi AS miss FROM estimates WHERE estimate IS NOT NULL)
SELECT baseline, count(miss) AS n, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
       CASE WHEN min(us_aqi) < max(us_aqi) THEN 1 - avg(miss * miss) / var_pop(us_aqi)
            ELSE (max(abs(miss)) = 0)::DOUBLE END AS r2
FROM baselines LEFT JOIN errors USING (baseline) GROUP BY baseline
"""
