"""Cluster cities by the shape of their daily cycle, using MLlib's k-means."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_size,
    avg,
    col,
    collect_list,
    count,
    expr,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from airshed.functions import utc
from airshed.functions.stats import round_for_ranking
from airshed.operators.joins import join_lookup
from airshed.operators.seasonality import hourly_means
from airshed.schema import CITY, TARGET
from airshed.workspace import Sized, materialize

MAX_ITERATIONS = 300
N_INIT = 10


@dataclass(frozen=True)
class Clusters:
    """Cluster assignments and centroids.

    `cities` holds each city's `amplitude`, `cluster` and `distance` to its centroid. `centres`
    holds each cluster's size and 24-value centroid.
    """

    cities: DataFrame
    centres: DataFrame


def daily_cycles(df: DataFrame, measure: str = TARGET) -> DataFrame:
    """Return the mean-centred hourly profile of each city that has data for all 24 hours."""
    mean = col(f"mean_{measure}")
    cycles = (
        hourly_means(df.dropna(subset=[measure]), [measure], [CITY])
        .groupBy(CITY)
        .agg(
            sort_array(collect_list(struct("hour", mean.alias("mean")))).alias("hours"),
            avg(mean).alias("level"),
        )
        .filter(array_size("hours") == utc.HOURS_PER_DAY)
    )
    # Round so that profiles differing only by floating-point summation order compare equal.
    profile = transform(
        "hours.mean", lambda value: round_for_ranking(value - col("level"))
    )
    amplitude = array_max("hours.mean") - array_min("hours.mean")
    return cycles.select(CITY, amplitude.alias("amplitude"), profile.alias("profile"))


def cluster_cycles(cycles: DataFrame, k: int, seed: int = 42) -> Clusters:
    """Group `daily_cycles` into `k` non-empty clusters, capped at the distinct profile count."""
    cycles = materialize(cycles).rows
    k = cycles.select("profile").distinct().limit(k).count()
    for attempt in range(N_INIT):
        assignments = _assign_clusters(cycles, k, seed + attempt)
        centroids = _compute_centroids(assignments)
        if centroids.n_rows == k:
            break
    else:
        raise RuntimeError(f"k-means left a cluster empty with each of {N_INIT} seeds")

    squared_diffs = zip_with(
        "profile", "centre", lambda value, centroid: (value - centroid) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    cities = join_lookup(assignments, centroids, ["cluster"]).withColumn(
        "distance", distance
    )
    return Clusters(
        cities.select(CITY, "amplitude", "cluster", "distance"), centroids.rows
    )


def _assign_clusters(cycles: DataFrame, k: int, seed: int) -> DataFrame:
    if k < 2:
        return cycles.withColumn("cluster", lit(0))
    vectors = cycles.withColumn("features", array_to_vector("profile"))
    k_means = KMeans(
        k=k, seed=seed, maxIter=MAX_ITERATIONS, tol=1e-9, predictionCol="cluster"
    )
    return k_means.fit(vectors).transform(vectors).drop("features")


def _compute_centroids(df: DataFrame) -> Sized:
    means = ", ".join(f"avg(profile[{hour}])" for hour in range(utc.HOURS_PER_DAY))
    centroid = expr(f"array({means})").alias("centre")
    return materialize(
        df.groupBy("cluster").agg(count("*").alias("n_cities"), centroid)
    )
