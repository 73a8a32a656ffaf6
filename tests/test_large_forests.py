"""Tests for random forests on datasets large enough to train trees in batches."""

import numpy as np
import pytest
from airshed.models.features import FEATURES
from airshed.models.mllib import TrainingSet
from airshed.schema import TARGET

N_ROWS = 500_000
USED_FEATURES = FEATURES[:3]


def make_synthetic_rows(spark, n_rows: int):
    """Generate synthetic rows where AQI depends most on city code and longitude is constant."""
    df = spark.range(n_rows).selectExpr(
        "id % 101 AS city_code", "id % 53 AS latitude", "7 AS longitude"
    )
    return df.selectExpr("*", f"double(city_code + 1.5 * latitude) AS {TARGET}")


@pytest.fixture(scope="module")
def fits() -> list[tuple[int, int]]:
    """Return a list for recording the tree count and row count of each MLlib fit."""
    return []


def test_grouping_preserves_rows_in_deterministic_order_and_unpersists(
    spark, monkeypatch
):
    monkeypatch.setattr("airshed.models.mllib.GUIDE_ROWS", 200)
    base_df = make_synthetic_rows(spark, 500).selectExpr(
        *USED_FEATURES, f"double(latitude > 20) AS {TARGET}"
    )
    df, orderings = base_df.union(base_df), []
    for input_df in (df, df.repartition(5)):
        with TrainingSet.of(input_df, USED_FEATURES, TARGET).grouped() as grouped:
            assert grouped.vectors.storageLevel.useDisk
            orderings.append(
                [(*vector, target) for vector, target in grouped.vectors.collect()]
            )
        assert not grouped.vectors.storageLevel.useDisk

    assert orderings[0] == orderings[1]
    assert sorted(orderings[0]) == sorted(map(tuple, df.collect()))
    assert np.count_nonzero(np.diff([row[-1] for row in orderings[0]])) == 1


@pytest.mark.parametrize(
    ("n_full", "n_more", "n_waves"), [(1, 0, 1), (1, 1, 2), (2, 0, 2)]
)
def test_partition_count_rounds_up_to_multiple_of_cores(
    spark, monkeypatch, n_full, n_more, n_waves
):
    monkeypatch.setattr("airshed.models.mllib.MAX_ROWS_PER_TASK", 10_000)
    n_cores = spark.sparkContext.defaultParallelism
    n_rows = (n_full * n_cores + n_more) * 10_000

    vectors_df = TrainingSet.of(
        make_synthetic_rows(spark, n_rows), USED_FEATURES, TARGET
    ).vectors

    assert (vectors_df.rdd.getNumPartitions(), vectors_df.count()) == (
        n_waves * n_cores,
        n_rows,
    )
