"""Experiments with multiple ridge models. Each takes one pass to fit them all and one to score."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    get,
    lit,
    posexplode,
    when,
)

from airshed.functions import utc
from airshed.functions.literals import array_literal
from airshed.functions.stats import error_metrics
from airshed.models.base import PREDICTION
from airshed.models.encoding import fit_city_codes
from airshed.models.evaluation import RIDGE, compute_metrics, score_estimates
from airshed.models.features import (
    FEATURES,
    LOCAL_FEATURES,
    Holdout,
    is_complete,
    with_features,
    with_local_features,
)
from airshed.models.linear import Factor, LinearModel, predict_from_coefficients
from airshed.models.splitting import IS_TRAIN, Timeline, split_each_city, train_size
from airshed.operators.equality import find_duplicate_cities
from airshed.operators.joins import join_lookup, union_all
from airshed.operators.ordering import rank_by
from airshed.operators.reshape import create_small_dataframe, append_null_row
from airshed.operators.summaries import collect_summaries, summarize_all
from airshed.schema import CITY, TARGET, TIME
from airshed.workspace import materialize, measure_size, run_concurrently

PENALTIES = (1, 100, 10_000, 1_000_000, 100_000_000)

_COLUMNS = (*FEATURES, TARGET)


def per_city_scores(observations: DataFrame) -> DataFrame:
    """Fit and evaluate one ridge model per city, using each city's own train/test split."""
    features_df = with_local_features(split_each_city(observations))
    is_train = col(IS_TRAIN) & is_complete()
    is_test = ~col(IS_TRAIN) & is_complete()
    models = materialize(
        RIDGE.fit_each(features_df.filter(is_train), LOCAL_FEATURES, TARGET, by=CITY)
    )
    prediction = when(
        is_test, predict_from_coefficients("coefficients", LOCAL_FEATURES)
    )
    return (
        join_lookup(features_df, models, [CITY], "left")
        .withColumn(PREDICTION, prediction)
        .groupBy(CITY)
        .agg(
            count_if(is_train).alias("n_train"),
            count_if(is_test).alias("n_test"),
            *error_metrics(col(TARGET), col(PREDICTION)),
        )
        .drop("n", "mean_error")
    )


def penalty_search(
    observations: DataFrame, penalties: Sequence[int] = PENALTIES
) -> DataFrame:
    """Rank penalties by validation MAE at the end of the training period. Test data is not used."""
    timeline = Timeline(observations)
    n_train = train_size(timeline.n_rows)
    results = run_concurrently(
        observations.sparkSession,
        {
            "codes": lambda: fit_city_codes(observations),
            "is_train": lambda: timeline.is_before(n_train),
            "is_fit": lambda: timeline.is_before(train_size(n_train)),
        },
    )
    train = with_features(observations, results["codes"]).filter(
        results["is_train"] & is_complete()
    )
    factor = summarize_all(train.filter(results["is_fit"]), _COLUMNS, Factor)
    solutions = [
        LinearModel.of(factor, FEATURES, penalty).coefficients for penalty in penalties
    ]
    predictions = (
        append_null_row(train.filter(~results["is_fit"]).select(*_COLUMNS))
        .select("*", posexplode(lit(list(penalties))).alias("index", "penalty"))
        .withColumn(
            "coefficients", get(array_literal(solutions, "array<double>"), "index")
        )
        .withColumn(PREDICTION, predict_from_coefficients("coefficients", FEATURES))
    )
    return compute_metrics(predictions, ["penalty"]).select(
        col("penalty").cast("long"),
        lit(factor.n_rows).cast("long").alias("n_fit"),
        col("n_rows").alias("n_validation"),
        "mae",
        "rmse",
        rank_by(asc_nulls_last("mae"), "penalty").alias("rank"),
    )


def backtest_by_month(observations: DataFrame) -> DataFrame:
    """Evaluate each calendar month with a ridge model fit on all prior data (expanding window)."""
    features_df = (
        with_features(observations, fit_city_codes(observations))
        .filter(is_complete())
        .withColumn("month_start", utc.month_start(TIME))
    )
    monthly_factors = collect_summaries(
        features_df, _COLUMNS, Factor, col("month_start")
    )
    cumulative = Factor.empty(len(FEATURES))
    model_rows = []
    for month, factor in monthly_factors.items():
        if cumulative.n_rows:
            model_rows.append(
                (month, cumulative.n_rows, cumulative.solve(RIDGE.penalty).tolist())
            )
        cumulative += factor

    schema = "month_start date, n_train long, coefficients array<double>"
    models = measure_size(
        create_small_dataframe(features_df.sparkSession, model_rows, schema)
    )
    predictions = join_lookup(features_df, models, ["month_start"]).withColumn(
        PREDICTION, predict_from_coefficients("coefficients", FEATURES)
    )
    scores = compute_metrics(predictions, ["month_start", "n_train"])
    return scores.withColumnRenamed("n_rows", "n_test").drop("n", "mean_error")


def duplicate_city_bias(observations: DataFrame) -> DataFrame:
    """Compare ridge test error with and without cities that duplicate another's air quality data."""
    results = run_concurrently(
        observations.sparkSession,
        {
            "holdout": lambda: Holdout.of(observations),
            "duplicates": lambda: find_duplicate_cities(observations),
        },
    )
    keep_flags = results["duplicates"].view(lambda df: df.select(CITY, "is_kept"))
    holdout = replace(
        results["holdout"],
        rows=join_lookup(results["holdout"].rows, keep_flags, [CITY]),
    )
    empty_factor = Factor.empty(len(FEATURES))
    factors = collect_summaries(holdout.train, _COLUMNS, Factor, col("is_kept"))
    variants = {
        "all_cities": (sum(factors.values(), empty_factor), holdout.test),
        "without_copies": (
            factors.get(True, empty_factor),
            holdout.test.filter("is_kept"),
        ),
    }

    def score_variant(variant: str, factor: Factor, test: DataFrame) -> DataFrame:
        prediction = LinearModel.of(factor, FEATURES, RIDGE.penalty).estimate()
        return score_estimates(test, {variant: prediction}, "variant").select(
            "variant",
            lit(factor.n_rows).cast("long").alias("n_train"),
            col("n_rows").alias("n_test"),
            "mae",
            "rmse",
        )

    return union_all(
        score_variant(variant, *inputs) for variant, inputs in variants.items()
    )
