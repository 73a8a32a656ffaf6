"""Tests for deduplication, shuffles and partitioning in hourly lag computation."""

import re

from pyspark.sql.functions import col

from airshed.operators.correlation import hourly_lag_correlation
from airshed.operators.lags import HOUR_INDEX, lagged, with_hourly_lags, with_lags
from airshed.schema import TARGET
from tests.compare import assert_same_rows


def make_readings_df(spark, n_rows: int, hour: str = "id"):
    return spark.range(n_rows).selectExpr(
        "id AS row_id",
        f"timestamp_seconds(3600 * {hour}) AS timestamp_utc",
        "'A' AS city",
        "if(id % 2 = 0, 0D, -0D) AS latitude",
        "1D AS longitude",
        f"double(id) AS {TARGET}",
    )


def test_deduplication_and_lags_share_one_shuffle(spark, capsys):
    hourly_lag_correlation(make_readings_df(spark, 100), [TARGET]).explain()
    shuffle_keys = re.findall(r"Exchange \w+\((\w+)", capsys.readouterr().out)
    assert shuffle_keys == ["column", "_key_hash"]


def test_partition_count_scales_with_row_count(spark, capsys):
    with_lags(spark.range(2**32), "id", ["id"], [1]).explain()
    [n_partitions] = re.findall(
        r"hashpartitioning\(.*, (\d+)\)", capsys.readouterr().out
    )
    assert int(n_partitions) > 1000


def test_uses_latest_record_for_heavily_duplicated_hour(spark):
    readings_df = make_readings_df(spark, 30_004, hour="if(id < 30000, 0, id % 2 + 1)")
    lagged_df = with_hourly_lags(readings_df, [TARGET], [TARGET], [1])
    assert_same_rows(
        lagged_df.select(HOUR_INDEX, TARGET, lagged(TARGET, 1).alias("earlier")),
        [(0, 29_999.0, None), (1, 30_002.0, 29_999.0), (2, 30_003.0, 30_002.0)],
    )
    assert set(lagged_df.select(col("latitude").cast("string")).collect()) == {("0.0",)}
