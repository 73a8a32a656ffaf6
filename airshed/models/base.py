"""Protocols for the learners and fitted models used by the jobs."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame

PREDICTION = "prediction"


class Model(Protocol):
    features: tuple[str, ...]
    n_train: int

    def predict(self, df: DataFrame, output_col: str = PREDICTION) -> DataFrame:
        """Add a prediction column, null if any feature is null or the training set was empty."""


class Learner(Protocol):
    def fit(self, train: DataFrame, features: Sequence[str], target: str) -> Model:
        """Fit a model on rows where the target and all features are non-null."""
