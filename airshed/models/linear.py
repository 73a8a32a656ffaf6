"""Exact, single-pass least squares and ridge regression for any number of groups.

Each task reduces its rows of `[1, features, target]` to the R factor of their QR decomposition.
Factors are merged by stacking and decomposing them again (tall-skinny QR). One small factor can
then be solved for any penalty, and per-group factors merge into the factor of their union. MLlib's
solver supports neither, nor does it give the minimum-norm solution for collinear features.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, pandas_udf

from airshed.models.base import PREDICTION
from airshed.operators.summaries import summarize, summarize_all

# Variation below this fraction of a column's norm is treated as floating-point error.
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Factor:
    """The triangular QR factor (`matrix`) that summarizes `n_rows` rows of features and target."""

    n_rows: int
    matrix: np.ndarray

    @classmethod
    def of(cls, batch: np.ndarray) -> "Factor":
        return cls(len(batch), np.linalg.qr(np.insert(batch, 0, 1, axis=1), mode="r"))

    @classmethod
    def empty(cls, n_features: int) -> "Factor":
        return cls.of(np.zeros((0, n_features + 1)))

    def __add__(self, other: "Factor") -> "Factor":
        stacked = np.vstack([self.matrix, other.matrix])
        return Factor(self.n_rows + other.n_rows, np.linalg.qr(stacked, mode="r"))

    def to_array(self) -> np.ndarray:
        return np.append([self.n_rows, self.matrix.shape[1]], self.matrix)

    @classmethod
    def from_array(cls, flat: np.ndarray) -> "Factor":
        return cls(int(flat[0]), flat[2:].reshape(-1, int(flat[1])))

    def solve(self, penalty: float) -> np.ndarray:
        """Return the intercept and weights that minimize squared error plus the L2 penalty."""
        # The first row encodes the column means; the remaining rows encode the centred columns.
        means = self.matrix[0, 1:] / self.matrix[0, 0]
        centred = self.matrix[1:, 1:]
        scales = np.linalg.norm(self.matrix[:, 1:], axis=0)
        has_variance = np.linalg.norm(centred, axis=0) > _TOLERANCE * scales
        active = np.flatnonzero(has_variance[:-1])
        weights = np.zeros(len(means) - 1)
        if has_variance[-1] and len(active):
            x, y = centred[:, active], centred[:, -1]
            weights[active] = (
                _solve_ridge(x, y, penalty)
                if penalty
                else _solve_min_norm(x, y, scales[active])
            )
        return np.append(means[-1] - means[:-1] @ weights, weights)


def _solve_ridge(x: np.ndarray, y: np.ndarray, penalty: float) -> np.ndarray:
    q, r = np.linalg.qr(np.vstack([x, np.sqrt(penalty) * np.eye(x.shape[1])]))
    return np.linalg.solve(r, q[: len(y)].T @ y)


def _solve_min_norm(x: np.ndarray, y: np.ndarray, scales: np.ndarray) -> np.ndarray:
    """Solve least squares for minimum-norm unscaled weights, using the scaled columns' rank."""
    u, singular_values, vt = np.linalg.svd(x / scales)
    rank = np.count_nonzero(singular_values > _TOLERANCE)
    weights = vt[:rank].T @ (u[:, :rank].T @ y / singular_values[:rank]) / scales
    null_space, _ = np.linalg.qr((vt[rank:] / scales).T)
    return weights - null_space @ (null_space.T @ weights)


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model.

    `coefficients` holds the intercept, then one weight per feature. It is empty if there were no
    training rows.
    """

    features: tuple[str, ...]
    n_train: int
    coefficients: tuple[float, ...]

    @classmethod
    def of(
        cls, factor: Factor, features: Sequence[str], penalty: float
    ) -> "LinearModel":
        coefficients = factor.solve(penalty).tolist() if factor.n_rows else []
        return cls(tuple(features), factor.n_rows, tuple(coefficients))

    def terms(self) -> dict[str, float]:
        return dict(zip(("intercept", *self.features), self.coefficients))

    def estimate(self) -> Column:
        return _weighted_sum(
            [f"{weight!r}D" for weight in self.coefficients], self.features
        )

    def predict(self, df: DataFrame, output_col: str = PREDICTION) -> DataFrame:
        return df.withColumn(output_col, self.estimate())

    def to_dict(self) -> dict:
        return {
            "features": self.features,
            "n_train": self.n_train,
            "terms": self.terms(),
        }

    @classmethod
    def from_dict(cls, data: dict) -> "LinearModel":
        return cls(
            tuple(data["features"]), data["n_train"], tuple(data["terms"].values())
        )


@dataclass(frozen=True)
class Linear:
    """Ridge learner with an unpenalized intercept. A `penalty` of 0 is ordinary least squares."""

    penalty: float = 0.0

    def fit(
        self, train: DataFrame, features: Sequence[str], target: str
    ) -> LinearModel:
        factor = summarize_all(train, [*features, target], Factor)
        return LinearModel.of(factor, features, self.penalty)

    def fit_each(
        self, train: DataFrame, features: Sequence[str], target: str, by: str
    ) -> DataFrame:
        """Fit one model per value of `by` on the executors and return their `coefficients`."""
        penalty = self.penalty

        @pandas_udf("array<double>")
        def solve(factors: pd.Series) -> pd.Series:
            return factors.map(lambda flat: Factor.from_array(flat).solve(penalty))

        factors_df = summarize(train, [*features, target], Factor, col(by))
        return factors_df.select("group", solve("summary")).toDF(by, "coefficients")


def predict_from_coefficients(coefficients_col: str, features: Sequence[str]) -> Column:
    """Predict from a per-row coefficient array column, such as the one `fit_each` returns."""
    weights = [
        f"get(`{coefficients_col}`, {index})" for index in range(len(features) + 1)
    ]
    return _weighted_sum(weights, features)


def _weighted_sum(weights: Sequence[str], features: Sequence[str]) -> Column:
    inputs = ["1", *(f"`{name}`" for name in features)]
    products = [f"{weight} * {value}" for weight, value in zip(weights, inputs)]
    return expr(" + ".join(products) or "double(NULL)")
