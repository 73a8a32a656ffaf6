"""Tests that approximate and non-unique results satisfy their error bounds and invariants."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from airshed.queries import merging, patterns, profiles
from airshed.schema import COORDINATES, FEEDS, KEY, MEASURES, SITE
from tests import awkward
from tests import brute_force as plain


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quartiles_within(row, values: pd.Series, rank_error: float) -> None:
    sorted_values = np.sort(values.dropna())
    n = len(sorted_values)
    assert row.n == n
    assert row.p25 <= row.p50 <= row.p75
    for quantile, estimate in [(0.25, row.p25), (0.5, row.p50), (0.75, row.p75)]:
        min_rank = max(math.floor((quantile - rank_error) * n), 1)
        max_rank = min(math.ceil((quantile + rank_error) * n) + 1, n)
        assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_approximate_quartiles(spark, data_dir):
    observations = plain.read(data_dir)
    result = profiles.approx_quartiles(spark, data_dir).collect()
    assert sorted(row.column_name for row in result) == sorted(COORDINATES + MEASURES)
    for row in result:
        values = observations[row.column_name]
        assert (row.min_value, row.max_value) == (values.min(), values.max())
        assert_quartiles_within(row, values, 0.001)


def test_quartile_rollup_from_stored_sketches(spark, data_dir, tmp_path):
    observations = plain.read(data_dir).dropna(subset="us_aqi")
    aqi = observations["us_aqi"]
    months = observations["timestamp_utc"].dt.strftime("%Y-%m")
    groups = {("all", "all", "all"): aqi}
    groups |= {
        ("city", city, "all"): values
        for city, values in aqi.groupby(observations["city"])
    }
    groups |= {
        ("city_month", *key): values
        for key, values in aqi.groupby([observations["city"], months])
    }

    rollup_df = profiles.approx_aqi_quartile_rollup(spark, data_dir, str(tmp_path))

    assert all("monthly_sketches" in path for path in rollup_df.inputFiles())
    result = rollup_df.collect()
    assert sorted(row[:3] for row in result) == sorted(groups)
    for row in result:
        assert_quartiles_within(row, groups[row[:3]], 0.02)


def test_approximate_coverage(spark, data_dir):
    coverage_df = merging.approx_monthly_coverage(spark, data_dir)
    estimates = {row[:2]: row[2:] for row in coverage_df.collect()}
    for feed in FEEDS:
        readings = plain.read(data_dir, f"{feed}_readings")
        months = readings["timestamp_utc"].map(
            lambda timestamp: timestamp.date().replace(day=1)
        )
        for month, rows in readings.groupby(months):
            n_rows, *approx_counts = estimates.pop((feed, month))
            exact_counts = [
                len(rows.drop_duplicates(columns)) for columns in ("city", SITE, KEY)
            ]
            assert n_rows == len(rows)
            assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)
    assert not estimates


def test_clusters_are_centred_and_converged(spark, data_dir, tmp_path):
    observations = plain.read(data_dir)
    hourly_means = observations.pivot_table(
        "us_aqi", "city", observations["timestamp_utc"].dt.hour
    ).dropna()
    daily_profiles = hourly_means.sub(hourly_means.mean(axis=1), axis=0)

    result = patterns.city_profile_clusters(spark, data_dir, str(tmp_path)).toPandas()

    result = result.set_index("city").sort_index()
    assert result.index.tolist() == daily_profiles.index.tolist()
    assert set(result["cluster"]) == {0, 1, 2, 3}
    assert result["amplitude"].to_numpy() == pytest.approx(
        np.ptp(daily_profiles.to_numpy(), axis=1)
    )
    centroids = daily_profiles.groupby(result["cluster"]).mean().to_numpy()
    distances = np.linalg.norm(daily_profiles.to_numpy()[:, None] - centroids, axis=2)
    assert distances.argmin(axis=1).tolist() == result["cluster"].tolist()
    assert result["distance"].to_numpy() == pytest.approx(
        distances.min(axis=1), abs=1e-6
    )
    saved_centroids = pd.read_parquet(tmp_path / "centres").sort_values("cluster")
    assert np.stack(saved_centroids["centre"]) == pytest.approx(centroids, abs=1e-6)


@pytest.mark.parametrize("n_shapes", [1, 3, 4])
def test_cluster_count_does_not_exceed_distinct_profiles(spark, tmp_path, n_shapes):
    template = awkward.make_hourly_series(
        random.Random(0), "", awkward.at(2021, 1, 1), 5
    )[0]
    rows = [
        template
        | {"city": f"{shape} {level}", "timestamp_utc": awkward.at(2021, 1, 1, hour)}
        | {"us_aqi": level / 10 + (hour == shape) * 100.0**shape}
        for shape in range(n_shapes)
        for level in range(3)
        for hour in range(24)
    ]
    data_dir = awkward.write_tables(tmp_path, {"observations": rows})
    result = patterns.city_profile_clusters(spark, data_dir).collect()
    assert {row.cluster for row in result} == set(range(n_shapes))
    assert len({(row.city[0], row.cluster) for row in result}) == n_shapes
