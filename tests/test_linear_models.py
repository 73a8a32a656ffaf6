"""Tests for linear models against closed-form solutions computed locally."""

import json

import numpy as np
import pandas as pd
import pytest

from airshed.models.evaluation import compute_metrics
from airshed.models.linear import Linear
from airshed.queries import streams
from tests import brute_force as plain
from tests.compare import assert_same_rows

TOLERANCE = 1e-7


@pytest.fixture(params=["sample", "odd rows, paths for large data"])
def data_dir(request, sample_dir, awkward_dir):
    if request.param == "sample":
        return sample_dir
    request.getfixturevalue("as_if_large")
    return awkward_dir


def test_saved_model_scores_stream(spark, data_dir):
    observations = plain.load_sorted_observations(data_dir)
    predictions = plain.predict_linear(
        plain.fit_linear(plain.load_holdout(data_dir)[0], 1), observations
    )
    expected = zip(observations["row_id"], plain.nan_to_none(predictions))
    assert_same_rows(streams.stream_score_aqi(spark, data_dir), expected, TOLERANCE)


@pytest.mark.parametrize("n_rows", [1, 2, 3, 200])
@pytest.mark.parametrize("penalty", [0, 50])
def test_collinear_and_constant_features_get_minimum_norm_weights(
    spark, n_rows, penalty
):
    a, b, noise = np.random.default_rng(n_rows).normal(size=(3, n_rows))
    features = {
        "a": a,
        "tenfold": 10 * a,
        "b": 1000 + b,
        "both": a - b,
        "constant": 31.5204,
    }
    pdf = pd.DataFrame(features | {"us_aqi": 3 * a + b + noise})

    model = Linear(penalty).fit(
        spark.createDataFrame(pdf).repartition(3), features, "us_aqi"
    )

    assert model.coefficients == pytest.approx(
        plain.fit_linear(pdf, penalty, features), abs=TOLERANCE
    )
    assert model.terms()["constant"] == 0


def test_r2_of_constant_target_is_one_only_for_exact_predictions(spark):
    rows = [
        ("exact", 0.1, 0.1),
        ("exact", 0.1, 0.1),
        ("off", 1.0, 1.0),
        ("off", 1.0, 2.0),
    ]
    rows.append(("unscored", 1.0, None))
    predictions_df = spark.createDataFrame(
        rows, "name string, us_aqi double, prediction double"
    )
    metrics_df = compute_metrics(predictions_df, ["name"]).select("name", "n", "r2")
    assert_same_rows(
        metrics_df, [("exact", 2, 1.0), ("off", 2, 0.0), ("unscored", 0, None)]
    )
