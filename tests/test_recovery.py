"""Tests that shuffle recomputation preserves results based on sampling, salting or row positions."""

import pytest

from airshed.queries import correlations, merging, preparation
from tests.compare import assert_matches_sql
from tests.failures import losing_shuffle_files

SQL_BY_QUERY = {
    merging.merge_air_weather: merging.MERGE_AIR_WEATHER_SQL,
    preparation.preprocess_observations: preparation.PREPROCESS_OBSERVATIONS_SQL,
    correlations.aqi_autocorrelation: correlations.AQI_AUTOCORRELATION_SQL,
}


def test_shuffle_file_loss_triggers_recomputation(spark):
    timestamp_df = spark.range(1).selectExpr(
        "reflect('java.lang.System', 'nanoTime') AS stamp"
    )
    slow_df = timestamp_df.repartition(2).selectExpr(
        "stamp", "reflect('java.lang.Thread', 'sleep', 500L)"
    )
    first_result = slow_df.collect()
    assert slow_df.collect() == first_result
    with losing_shuffle_files(spark):
        slow_df.collect()
    assert slow_df.collect() != first_result


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_shuffle_file_loss_does_not_change_results(
    spark, small_sample_dir, as_if_large, query
):
    with losing_shuffle_files(spark):
        assert_matches_sql(
            query(spark, small_sample_dir), SQL_BY_QUERY[query], small_sample_dir
        )
