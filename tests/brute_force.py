"""Reference pandas and NumPy implementations of the model steps, used to verify the Spark jobs."""

from pathlib import Path

import numpy as np
import pandas as pd

from airshed.models.features import FEATURES
from airshed.models.mllib import MLlibModel, tree_nodes
from airshed.schema import MEASURES


def read(data_dir: str, table_name: str = "observations") -> pd.DataFrame:
    return pd.read_parquet(Path(data_dir, f"{table_name}.parquet"))


def with_features(rows: pd.DataFrame, known_cities: pd.Series) -> pd.DataFrame:
    city_codes = {city: code for code, city in enumerate(sorted(set(known_cities)))}
    time = rows["timestamp_utc"].dt
    return rows.assign(
        city_code=rows["city"].map(city_codes),
        hour=time.hour,
        day=time.day,
        day_of_week=time.weekday,
        month=time.month,
    )


def load_sorted_observations(data_dir: str) -> pd.DataFrame:
    """Load the observations, add feature columns and sort chronologically."""
    rows = read(data_dir)
    return with_features(rows, rows["city"]).sort_values(
        ["timestamp_utc", "city", "row_id"]
    )


def split_chronologically(rows: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    n_train = len(rows) * 4 // 5
    return rows[:n_train], rows[n_train:]


def complete(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.dropna(subset=list(MEASURES))


def load_holdout(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    return tuple(
        map(complete, split_chronologically(load_sorted_observations(data_dir)))
    )


def fit_linear(
    train: pd.DataFrame, penalty, features=FEATURES, target="us_aqi"
) -> np.ndarray:
    """Fit a ridge regression and return the intercept followed by the minimum-norm weights."""
    x = train[list(features)].to_numpy(float)
    y = train[target].to_numpy()
    centred = np.where(np.ptp(x, axis=0) > 0, x - x.mean(axis=0), 0)
    augmented = np.vstack([centred, np.sqrt(penalty) * np.eye(len(features))])
    weights = np.linalg.lstsq(
        augmented, np.append(y - y.mean(), np.zeros(len(features))), 1e-12
    )[0]
    return np.append(y.mean() - x.mean(axis=0) @ weights, weights)


def predict_linear(
    coefficients: np.ndarray, rows: pd.DataFrame, features=FEATURES
) -> np.ndarray:
    return coefficients[0] + rows[list(features)].to_numpy(float) @ coefficients[1:]


def compute_regression_metrics(actual, predictions) -> tuple[float, float, float]:
    """Return the mean absolute error, root mean squared error and R2."""
    actual = np.asarray(actual)
    errors = predictions - actual
    mse = np.mean(errors**2)
    r2 = 1 - mse / actual.var() if np.ptp(actual) else np.allclose(errors, 0)
    return float(np.abs(errors).mean()), float(np.sqrt(mse)), float(r2)


def evaluate_ridge(
    train: pd.DataFrame, test: pd.DataFrame, penalty=1, features=FEATURES
) -> tuple:
    if train.empty or test.empty:
        return None, None, None
    coefficients = fit_linear(train, penalty, features)
    return compute_regression_metrics(
        test["us_aqi"], predict_linear(coefficients, test, features)
    )


class TreeEnsemble:
    """Reference predictor that traverses the trees of a fitted ensemble one level at a time."""

    def __init__(self, model: MLlibModel):
        nodes = tree_nodes(model.fitted).selectExpr(
            "treeID",
            "nodeData.*",
            "nodeData.split.featureIndex AS feature",
            "get(nodeData.split.leftCategoriesOrThreshold, 0) AS threshold",
        )
        self.nodes = [
            group.sort_values("id") for _, group in nodes.toPandas().groupby("treeID")
        ]
        weights = np.array(model.fitted.treeWeights)
        self._weights = weights if model.train_rmse else weights / len(weights)

    def leaves(self, tree_id: int, rows: pd.DataFrame) -> np.ndarray:
        left, right, feature, threshold = (
            self.nodes[tree_id][name].to_numpy()
            for name in ("leftChild", "rightChild", "feature", "threshold")
        )
        values = rows[list(FEATURES)].to_numpy(float)
        node = np.zeros(len(rows), int)
        while (is_split := left[node] >= 0).any():
            goes_left = values[np.arange(len(rows)), feature[node]] <= threshold[node]
            node = np.where(
                is_split, np.where(goes_left, left[node], right[node]), node
            )
        return node

    def step(self, tree_id: int, rows: pd.DataFrame) -> np.ndarray:
        """Return one tree's weighted contribution to each row's prediction."""
        predictions = self.nodes[tree_id]["prediction"].to_numpy()
        return self._weights[tree_id] * predictions[self.leaves(tree_id, rows)]

    def predict(self, rows: pd.DataFrame) -> np.ndarray:
        return sum(self.step(tree_id, rows) for tree_id in range(len(self.nodes)))


def nan_to_none(values) -> list:
    return [None if pd.isna(value) else value for value in values]
