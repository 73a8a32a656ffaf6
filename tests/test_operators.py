"""Tests for operators on small inputs against local reference implementations."""

import math
import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from airshed.models.splitting import Timeline
from airshed.operators import correlation, distributions, equality, similarity
from airshed.operators.components import connected_components
from airshed.operators.lags import lagged, with_lags
from airshed.operators.ordering import with_position
from airshed.operators.reshape import create_small_dataframe
from tests import awkward
from tests.compare import assert_same_rows

few_examples = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
grouped_keys = st.tuples(
    st.sampled_from("aab"), st.text(max_size=2), st.integers(-9, 9)
)


@few_examples
@given(st.sets(grouped_keys, min_size=30))
def test_positions_match_sort_order(spark, as_if_large, keys):
    df = create_small_dataframe(
        spark, keys, "group string, name string, number long"
    ).repartition(3)
    expected = [
        (*key, sum(other[0] == key[0] and other < key for other in keys))
        for key in keys
    ]
    assert_same_rows(with_position(df, ["name", "number"], ["group"]), expected)


@few_examples
@given(st.sets(st.integers(-30, 30), min_size=10))
def test_lags_handle_block_boundaries_and_index_gaps(spark, as_if_large, indexes):
    df = create_small_dataframe(
        spark, [(index, index) for index in indexes], "index long, value long"
    )
    lags = (0, 1, 9)
    lagged_df = with_lags(df, "index", ["value"], lags)
    expected = [
        tuple(i - lag if i - lag in indexes else None for lag in lags) for i in indexes
    ]
    actual_df = lagged_df.select(
        *[lagged("value", lag).alias(f"lag_{lag}") for lag in lags]
    )
    assert_same_rows(actual_df, expected)


def test_time_split_breaks_ties_by_city_then_row_id(spark):
    rows = [
        (row_id, awkward.at(2021, 1, 1, hour), city)
        for row_id, (city, hour) in enumerate(
            (city, h) for city in "bbaZc" for h in range(3)
        )
    ]
    df = create_small_dataframe(
        spark, rows, "row_id long, timestamp_utc timestamp, city string"
    )
    ordered_ids = [row[0] for row in sorted(rows, key=lambda row: (*row[1:], row[0]))]
    timeline = Timeline(df)
    for position in (0, 12, 13, 15):
        before_split_df = df.where(timeline.is_before(position)).select("row_id")
        assert_same_rows(
            before_split_df, [(row_id,) for row_id in ordered_ids[:position]]
        )


def test_summary_statistics_handle_sparse_and_constant_columns(spark):
    rows = [
        (1.0, 0.1, 7.0, None),
        (2.0, 0.1, None, None),
        (3.0, 0.1, math.nan, math.nan),
    ]
    rows.append((10.0, None, None, None))
    df = create_small_dataframe(
        spark, rows, "four double, constant double, one double, none double"
    )
    expected = [
        ("four", 4, 4.0, math.sqrt(50 / 3), 1.0, 1.75, 2.5, 4.75, 10.0),
        ("constant", 3, 0.1, 0.0, 0.1, 0.1, 0.1, 0.1, 0.1),
        ("one", 1, 7.0, None, 7.0, 7.0, 7.0, 7.0, 7.0),
        ("none", 0, *[None] * 7),
    ]
    assert_same_rows(distributions.describe(df, df.columns), expected, tolerance=1e-15)


@pytest.mark.parametrize(
    ("values", "n_bins"),
    [
        ([n / 10 for n in range(31)], 30),
        ([0, 2, 4, 10], 5),
        ([3, 3], 4),
        ([-1e-9, 0, 1e22], 1),
    ],
)
def test_histograms_match_numpy_at_bin_edges(spark, values, n_bins):
    rows = [(value, None) for value in [*map(float, values), None, math.nan]]
    df = create_small_dataframe(spark, rows, "x double, empty double")
    counts, edges = np.histogram(values, n_bins)
    expected = zip(["x"] * n_bins, range(n_bins), edges, edges[1:], counts)
    assert_same_rows(
        distributions.histograms(df, df.columns, n_bins), expected, tolerance=0
    )


def test_correlation_handles_constant_and_large_offset_columns(spark):
    noise = np.random.default_rng(0).normal(size=(2, 17_544))
    pdf = pd.DataFrame(
        {"constant": 31.5204, "x": noise[0], "offset": 1e7 + noise.sum(axis=0)}
    )
    pdf["constant_where_x_is"] = np.where(pdf.index < 5, pdf.index, 0.1)
    pdf.loc[:4, "x"] = np.nan
    expected = pdf.sub(pdf.iloc[-1]).corr().stack(future_stack=True)

    df = spark.createDataFrame(pdf).repartition(7)
    matrix_df = correlation.correlation_matrix(df, df.columns).drop("n_pairs")

    assert_same_rows(
        matrix_df, [(*pair, None if r != r else r) for pair, r in expected.items()]
    )


@pytest.mark.parametrize(
    ("a", "b", "n_mismatch"),
    [
        ([1.0, None], [1.0, math.nan], 0),
        ([1.0, None], [1.0], 1),
        ([], [], 0),
        ([], [None], 1),
    ],
)
def test_compare_series_distinguishes_missing_rows_from_nulls(spark, a, b, n_mismatch):
    rows = [
        (city, i, x)
        for city, values in {"a": a, "b": b}.items()
        for i, x in enumerate(values)
    ]
    df = create_small_dataframe(spark, rows, "city string, row_id long, x double")
    comparison_df = equality.compare_series(df, "a", "b", ["x"])
    assert comparison_df.collect() == [(len(a), len(b), n_mismatch, n_mismatch == 0)]


def test_duplicate_detection_is_exact_when_all_fingerprints_collide(spark, monkeypatch):
    monkeypatch.setattr(equality, "fingerprint", lambda columns: lit(0))
    items_by_city = {
        "a": [1, 2],
        "b": [1, 3],
        "c": [2, 1],
        "d": [3, 1],
        "e": [2, 3],
        "f": [1],
        "g": [1, 3],
    }
    rows = [(city, item) for city, items in items_by_city.items() for item in items]
    duplicates_df = equality.find_duplicate_sets(
        create_small_dataframe(spark, rows, "city string, item long"), ["item"]
    )
    assert_same_rows(duplicates_df, [("c", "a"), ("d", "b"), ("g", "b")])


def test_connected_components_of_long_chain_cycle_and_star(spark):
    chain = random.Random(0).sample(range(100, 400), 300)
    edges = [*zip(chain, chain[1:]), (1, 2), (2, 3), (3, 1), (2, 1), (5, 5)]
    edges += [(99, leaf) for leaf in range(10, 99)]
    expected = [(2, 1), (3, 1)] + [(node, 10) for node in range(11, 100)]
    expected += [(node, 100) for node in range(101, 400)]
    assert_same_rows(
        connected_components(create_small_dataframe(spark, edges, "a long, b long")),
        expected,
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5)])
def test_similar_cities_match_brute_force_jaccard(spark, as_if_large, threshold):
    rng = random.Random(3)
    items_by_city = {"four": {1, 2, 3, 4}, "five": {1, 2, 3, 4, 5}}
    for cluster, size in enumerate([1, 5, 20, 200]):
        base_items = range(1000 * cluster, 1000 * cluster + size)
        for member in range(12):
            noise_items = {-rng.randrange(1, 500) for _ in range(member * size // 80)}
            sampled_items = {
                item for item in base_items if rng.random() > (member - 2) / 60
            }
            items_by_city[f"{rng.random():.4f}"] = sampled_items | noise_items | {9999}
    rows = [
        (city, item)
        for city, items in items_by_city.items()
        for item in [*items, None, min(items)]
    ]
    df = create_small_dataframe(spark, rows, "city string, item long")

    pairs, groups = [], {city: {city} for city in items_by_city}
    for a, b in combinations(sorted(items_by_city), 2):
        n_shared = len(items_by_city[a] & items_by_city[b])
        n_union = len(items_by_city[a] | items_by_city[b])
        if Fraction(n_shared, n_union) >= threshold:
            pairs.append((a, b, n_shared, n_union, n_shared / n_union))
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])

    assert_same_rows(similarity.similar_pairs(df, threshold, ["item"]), pairs)
    expected = [(city, min(group), len(group)) for city, group in groups.items()]
    assert_same_rows(similarity.similar_groups(df, threshold, ["item"]), expected)
