"""Fit and evaluate models on a train/test split, and compare them with naive baselines."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    count,
    create_map,
    explode,
    get,
    lit,
    posexplode,
    when,
)

from airshed.functions import utc
from airshed.functions.stats import error_metrics, sample_std
from airshed.models.base import PREDICTION, Learner, Model
from airshed.models.ensembles import Boosting, Forest
from airshed.models.features import FEATURES
from airshed.models.linear import Linear
from airshed.models.splitting import IS_TRAIN, Timeline
from airshed.operators.joins import join_skewed
from airshed.operators.ordering import rank_by
from airshed.operators.reshape import to_long_format, append_null_row, with_column_names
from airshed.schema import MEASURES, SITE, TARGET, TIME
from airshed.workspace import run_concurrently

RIDGE = Linear(penalty=1.0)

# The five regressors that are compared by default.
STANDARD_LEARNERS = {
    "Linear Regression": Linear(),
    "Ridge Regression": RIDGE,
    "Random Forest": Forest(n_trees=200, seed=42),
    "Boosted 300": Boosting(n_trees=300, learning_rate=0.05, depth=8, seed=42),
    "Boosted 500": Boosting(n_trees=500, learning_rate=0.05, depth=8, seed=42),
}

# Lag in hours for each persistence baseline, which predicts the site's earlier target value.
PERSISTENCE_HOURS = {"previous_hour": 1, "previous_day": 24}


def fit_all(
    learners: Mapping[str, Learner],
    train: DataFrame,
    features: Sequence[str] = FEATURES,
    target: str = TARGET,
) -> dict[str, Model]:
    """Fit the learners concurrently. Boosting iterations shared between learners run only once."""
    longest_runs = {
        name: _find_longest_boosting_run(learner, learners)
        for name, learner in learners.items()
    }
    fit_tasks = {
        name: partial(learner.fit, train, features, target)
        for name, learner in learners.items()
        if longest_runs[name] is None
    }
    models = run_concurrently(train.sparkSession, fit_tasks)
    return {
        name: (
            models[name]
            if name in models
            else learner.taken_from(models[longest_runs[name]])
        )
        for name, learner in learners.items()
    }


def _find_longest_boosting_run(
    learner: Learner, candidates: Mapping[str, Learner]
) -> str | None:
    """Return the name of the longest boosting run that has `learner` as a prefix, if any."""
    if not isinstance(learner, Boosting):
        return None
    tree_counts = {
        name: other.n_trees
        for name, other in candidates.items()
        if learner.is_start_of(other)
    }
    return max(tree_counts, key=tree_counts.get, default=None)


def compute_metrics(
    predictions: DataFrame, by: Sequence[str] = (), target: str = TARGET
) -> DataFrame:
    """Compute `n_rows` per group, plus `error_metrics` over the `n` rows with a `prediction`."""
    metric_cols = error_metrics(col(target), col(PREDICTION))
    return predictions.groupBy(*by).agg(count(target).alias("n_rows"), *metric_cols)


def score_estimates(
    df: DataFrame, estimates: Mapping[str, Column], name_col: str, target: str = TARGET
) -> DataFrame:
    """Run `compute_metrics` on several estimates in one pass, with their names in `name_col`."""
    wide_df = append_null_row(
        df.select(target, array(*estimates.values()).alias("estimates"))
    )
    long_df = wide_df.select(
        "*", posexplode(lit(list(estimates))).alias("index", name_col)
    )
    return compute_metrics(
        long_df.withColumn(PREDICTION, get("estimates", "index")), [name_col], target
    )


def leaderboard(
    models: Mapping[str, Model], test: DataFrame, target: str = TARGET
) -> DataFrame:
    """Evaluate the models on the test set and rank them by mean absolute error."""
    estimates = {}
    for index, (name, model) in enumerate(models.items()):
        test = model.predict(test, f"_estimate_{index}")
        estimates[name] = col(f"_estimate_{index}")
    n_train = _map_lookup(
        {name: model.n_train for name, model in models.items()}, "model"
    )
    return score_estimates(test, estimates, "model", target).select(
        "model",
        n_train.cast("long").alias("n_train"),
        col("n_rows").alias("n_test"),
        "mae",
        "rmse",
        "r2",
        rank_by(asc_nulls_last("mae"), "model").alias("rank"),
    )


def _map_lookup(mapping: Mapping[object, object], key_col: str) -> Column:
    """Look up each row's `key_col` value in a small literal map."""
    return create_map(*[lit(item) for entry in mapping.items() for item in entry])[
        col(key_col)
    ]


def naive_baselines(observations: DataFrame) -> DataFrame:
    """Compute test metrics for the training-mean and per-site persistence baselines."""
    labelled_df = (
        observations.withColumn(IS_TRAIN, Timeline(observations).is_train())
        .dropna(subset=[TARGET])
        .select(*SITE, TIME, utc.hour_index(TIME).alias("hour"), TARGET, IS_TRAIN)
    )
    test = labelled_df.filter(~col(IS_TRAIN))
    train_mean, first_test_day = labelled_df.agg(
        avg(when(col(IS_TRAIN), col(TARGET))),
        F.min(when(~col(IS_TRAIN), utc.day_index(TIME))),
    ).first()

    # Key each reading by the hours it predicts, then average per join key before joining.
    min_hour = ((first_test_day or 0) * utc.HOURS_PER_DAY) - max(
        PERSISTENCE_HOURS.values()
    )
    lag = col("lag")
    persistence_df = (
        labelled_df.filter(col(TIME) >= utc.hour_start(lit(min_hour)))
        .withColumn("lag", explode(lit(list(PERSISTENCE_HOURS.values()))))
        .groupBy(*SITE, (col("hour") + lag).alias("hour"))
        .agg(
            *[
                avg(when(lag == hours, col(TARGET))).alias(name)
                for name, hours in PERSISTENCE_HOURS.items()
            ]
        )
    )
    estimates = {"train_mean": lit(train_mean).cast("double")}
    estimates |= {name: col(name) for name in PERSISTENCE_HOURS}
    joined_df = join_skewed(test, persistence_df, [*SITE, "hour"], "left")
    return score_estimates(joined_df, estimates, "baseline").select(
        "baseline", "n", "mae", "rmse", "r2"
    )


def split_shift(
    observations: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Compare each measure's count, mean and standard deviation across the chronological split."""
    split_df = observations.select(
        Timeline(observations).is_train().alias(IS_TRAIN), *measures
    )
    split_values = {
        "train": when(col(IS_TRAIN), col("value")),
        "test": when(~col(IS_TRAIN), col("value")),
    }
    agg_exprs = [
        agg_func(value).alias(f"{name}_{split}")
        for name, agg_func in (("n", count), ("mean", avg), ("std", sample_std))
        for split, value in split_values.items()
    ]
    long_df = to_long_format(append_null_row(split_df), measures, [IS_TRAIN])
    return with_column_names(long_df.groupBy("column").agg(*agg_exprs), measures)
