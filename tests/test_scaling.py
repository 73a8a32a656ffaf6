"""Tests for query plan properties that affect scalability on large and skewed data."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, spark_partition_id
from airshed.operators import components, equality, joins
from airshed.operators.lags import with_lags
from airshed.operators.ordering import with_position
from airshed.operators.summaries import summarize
from airshed.queries.catalog import QUERIES
from airshed.workspace import materialize

N_ROWS = 120_000


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def unaided(spark):
    """Disable AQE and automatic broadcast joins so that shuffles run as written."""
    settings = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows have key 0."""
    return spark.range(N_ROWS, numPartitions=32).withColumn(
        "key", expr("id % 2 * (id % 1000)")
    )


def get_max_partition_fraction(df, n_rows: int = N_ROWS) -> float:
    """Return the fraction of rows in the largest partition, forcing evaluation of all columns."""
    partition_stats_df = df.groupBy(spark_partition_id()).agg(
        count("*"), F.max(F.hash(*df.columns))
    )
    sizes = [size for _, size, _ in partition_stats_df.collect()]
    assert sum(sizes) == n_rows
    return max(sizes) / n_rows


def test_positions_and_lags_distribute_hot_group_across_partitions(unaided, skewed):
    numbered_df = with_position(skewed, ["id"], ["key"])
    assert get_max_partition_fraction(numbered_df) < 0.3
    assert (
        get_max_partition_fraction(
            with_lags(numbered_df, "position", ["id"], [1], ["key"])
        )
        < 0.3
    )


def test_hot_join_key_is_salted_on_either_side(spark, unaided, skewed):
    unique_keys_df = spark.range(1000).toDF("key")
    assert get_max_partition_fraction(skewed.join(unique_keys_df, "key")) > 0.5
    assert (
        get_max_partition_fraction(joins.join_skewed(skewed, unique_keys_df, ["key"]))
        < 0.3
    )
    assert (
        get_max_partition_fraction(
            joins.join_many_to_many(unique_keys_df, skewed, ["key"])
        )
        < 0.3
    )


def test_hot_key_is_salted_when_rows_differ_only_in_map_column(spark, unaided, skewed):
    tagged_df = skewed.coalesce(1).selectExpr("key", "map('id', id) AS tags")
    joined_df = joins.join_skewed(tagged_df, spark.range(1000).toDF("key"), ["key"])
    assert get_max_partition_fraction(joined_df.select("key", "tags.id")) < 0.3


@pytest.mark.parametrize("replanning", [True, False])
def test_join_avoids_skew_for_exact_duplicates_in_single_file(
    spark, request, replanning
):
    if not replanning:
        request.getfixturevalue("unaided")
    large_df, small_df = (
        materialize(
            spark.range(-n, 100, 1, 1).selectExpr("greatest(id, -1) AS key", value_expr)
        ).rows
        for n, value_expr in ((20_000, "'a' AS left"), (500, "'b' AS right"))
    )
    assert (
        get_max_partition_fraction(
            joins.join_many_to_many(small_df, large_df, ["key"]), 20_000 * 500 + 100
        )
        < 0.3
    )


@pytest.mark.parametrize(
    ("step", "ends"),
    [
        (components._large_star, ("id", "-1L")),
        (components._small_star, (f"{N_ROWS}L", "id")),
    ],
)
def test_star_steps_avoid_skew_for_high_degree_node(
    spark, unaided, monkeypatch, step, ends
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    edges = materialize(spark.range(N_ROWS).selectExpr(*ends).toDF("node", "root"))
    assert get_max_partition_fraction(step(edges).toDF("a", "b")) < 0.3


def test_duplicate_detection_avoids_skew_for_large_city_group(unaided, skewed):
    cities_df = skewed.select(col("id").cast("string").alias("city"), "key")
    assert (
        get_max_partition_fraction(equality._group_by_fingerprint(cities_df, ["key"]))
        < 0.3
    )
    duplicates_df = equality.find_duplicate_sets(cities_df, ["key"])
    assert duplicates_df.count() == N_ROWS - 501
    assert duplicates_df.filter("leader = '0'").count() == N_ROWS // 2 - 1


def test_salting_handles_many_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 10)
    df = spark.range(36_000).selectExpr("id % 3000 AS key")
    assert joins._detect_hot_slots([df], ["key"]).count() > 2900
    key_counts_df = joins.join_many_to_many(df, df, ["key"]).groupBy("key").count()
    assert key_counts_df.groupBy("count").count().collect() == [(144, 3000)]


def test_repartitioning_does_not_reduce_parallelism_of_large_input(spark):
    large_df = spark.range(2**30, numPartitions=64)
    assert joins.ensure_parallelism(large_df) is large_df
    assert "RoundRobinPartitioning(2049)" in str(
        joins.repartition_evenly(large_df)._jdf.queryExecution()
    )


def test_interleaved_groups_are_summarized_about_once_per_task(spark):
    class BlockCount(int):
        """Summary that counts the blocks aggregated for a group."""

        of = classmethod(lambda cls, block: cls(1))
        from_array = classmethod(lambda cls, values: cls(values[0]))

        def __add__(self, other):
            return type(self)(int(self) + int(other))

        def to_array(self):
            return np.array([float(self)])

    df = spark.range(N_ROWS, numPartitions=2)
    avg_blocks_df = summarize(df, ["id"], BlockCount, col("id") % 200).agg(
        avg(col("summary")[0])
    )
    assert avg_blocks_df.first()[0] < 2.1


def test_lookup_is_broadcast_only_below_size_threshold(
    spark, unaided, skewed, plan_of, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100_000)
    small_lookup, large_lookup = (
        materialize(spark.range(1000).toDF("key").withColumn("name", lit("x" * length)))
        for length in (10, 200)
    )
    broadcast_pattern = re.compile(r"BroadcastExchange\nInput .*name#")
    assert broadcast_pattern.search(
        plan_of(joins.join_lookup(skewed, small_lookup, ["key"]))
    )
    assert not broadcast_pattern.search(
        plan_of(joins.join_lookup(skewed, large_lookup, ["key"]))
    )
    assert (
        get_max_partition_fraction(joins.join_lookup(skewed, large_lookup, ["key"]))
        < 0.3
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("monthly_profile", {"timestamp_utc", "us_aqi"}),
        ("daily_aqi_by_city", {"timestamp_utc", "city", "us_aqi"}),
        # The last two columns come from the small table of rows that overlap between buckets.
        ("aqi_autocorrelation", {"row_id", "us_aqi", "_bucket", "_is_borrowed"}),
        ("aqi_histogram", {"us_aqi"}),
        ("site_gaps", {"timestamp_utc", "city", "latitude", "longitude"}),
        ("merge_coverage_by_city", {"timestamp_utc", "city", "latitude", "longitude"}),
    ],
)
def test_queries_prune_columns_and_stay_distributed(
    spark, sample_dir, plan_of, name, columns
):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    schemas = " ".join(re.findall(r"ReadSchema: (.*)", plan))
    assert set(re.findall(r"(\w+):", schemas)) == columns
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python|Arrow", plan)


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("city_series", "EqualTo(city,Marovesh)"),
        ("backfill_request_plan", "GreaterThanOrEqual(timestamp_utc"),
        ("validate_responses", "EqualTo(feed,air)"),
    ],
)
def test_filters_are_pushed_down(spark, sample_dir, plan_of, name, pushed):
    assert pushed in plan_of(QUERIES[name](spark, sample_dir))


def test_request_plan_has_no_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["request_plan"](spark, sample_dir))
    assert not re.search(r"\bExchange|Cartesian", plan)
