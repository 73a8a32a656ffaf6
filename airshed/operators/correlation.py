"""Pearson correlations between columns and across time lags.

Each correlation uses pairwise-complete rows, where both values are present. `r` is null if there
are fewer than two such rows or either column is constant over them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from airshed.functions import utc
from airshed.functions.literals import item_at
from airshed.functions.missing import nan_to_null
from airshed.functions.stats import round_for_ranking, pearson
from airshed.operators.lags import lagged, with_hourly_lags, with_row_lags
from airshed.operators.ordering import rank_by
from airshed.operators.reshape import (
    to_long_format,
    create_small_dataframe,
    append_null_row,
)
from airshed.operators.summaries import summarize_all
from airshed.schema import ROW_ID, TARGET, TIME

# Default lags, in rows or hours, from the previous reading to the same time a day earlier.
LAGS = (1, 3, 6, 12, 24)
SEASONAL_FEATURES = ("hour", "month")


def _correlate(
    rows: DataFrame,
    target: str,
    features: Sequence[Column | str],
    labels: Mapping[str, Sequence[str | int]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute `n_pairs` and `r` between the target and each feature, per group.

    `labels` maps output column names to identifying values, one per feature. Pairs are unpivoted
    and partially aggregated within one stage, so only their moments are shuffled.
    """
    aliases = [f"_{index}" for index in range(len(features))]
    wide_df = rows.select(*by, target, *features).toDF(*by, "target", *aliases)
    x, y = nan_to_null("target"), col("value")
    label_cols = [
        item_at(values, "column").alias(name) for name, values in labels.items()
    ]
    return (
        to_long_format(
            wide_df if by else append_null_row(wide_df), aliases, [*by, "target"]
        )
        .withColumns({"x": when(y.isNotNull(), x), "y": when(x.isNotNull(), y)})
        .groupBy(*by, "column")
        .agg(count("x").alias("n_pairs"), pearson(col("x"), col("y")).alias("r"))
        .select(*by, *label_cols, "n_pairs", "r")
    )


@dataclass(frozen=True)
class _PairMoments:
    """Pairwise statistics: matrix entry (a, b) describes column a where a and b are both present."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, batch: np.ndarray) -> "_PairMoments":
        columns = np.ascontiguousarray(batch.T)
        is_valid = ~np.isnan(columns)
        # Centre on the median to preserve precision with large values or outliers.
        medians = [
            np.median(x[mask]) if mask.any() else 0
            for x, mask in zip(columns, is_valid)
        ]
        centre = np.array(medians)[:, None]
        deviations = np.where(is_valid, columns - centre, 0)
        weights = is_valid.T.astype(float)
        n = weights.T @ weights
        sums = deviations @ weights
        mean_offset = sums / np.maximum(n, 1)
        pairwise_values = [columns.compress(mask, axis=1) for mask in is_valid]
        return cls(
            n,
            centre + mean_offset,
            deviations**2 @ weights - sums * mean_offset,
            deviations @ deviations.T - sums * mean_offset.T,
            np.column_stack(
                [np.fmin.reduce(x, axis=1, initial=np.inf) for x in pairwise_values]
            ),
            np.column_stack(
                [np.fmax.reduce(x, axis=1, initial=-np.inf) for x in pairwise_values]
            ),
        )

    def __add__(self, other: "_PairMoments") -> "_PairMoments":
        n = self.n + other.n
        delta = other.mean - self.mean
        mean_update = delta * other.n / np.maximum(n, 1)
        return _PairMoments(
            n,
            self.mean + mean_update,
            self.squares + other.squares + self.n * mean_update * delta,
            self.products + other.products + self.n * mean_update * delta.T,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )

    def to_array(self) -> np.ndarray:
        return np.append(len(self.n), astuple(self))

    @classmethod
    def from_array(cls, flat: np.ndarray) -> "_PairMoments":
        return cls(*flat[1:].reshape(-1, int(flat[0]), int(flat[0])))

    def r(self, a: int, b: int) -> float | None:
        pair_idx = [a, b], [b, a]
        if (
            not all(self.low[pair_idx] < self.high[pair_idx])
            or min(self.squares[pair_idx]) <= 0
        ):
            return None
        denominator = np.sqrt(self.squares[pair_idx].prod())
        return (
            1.0
            if a == b
            else float(np.clip(self.products[pair_idx].mean() / denominator, -1, 1))
        )


def correlation_matrix(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `n_pairs` and `r` for every ordered pair (`col_a`, `col_b`) in one pass.

    The number of pairs is quadratic in the column count, so sums are computed as matrix products.
    MLlib's `Correlation` does that too, but does not support pairwise deletion of missing values.
    """
    moments = summarize_all(rows, columns, _PairMoments)
    records = [
        (columns[a], columns[b], int(moments.n[a, b]), moments.r(a, b))
        for a, b in product(range(len(columns)), repeat=2)
    ]
    schema = "col_a string, col_b string, n_pairs long, r double"
    return create_small_dataframe(rows.sparkSession, records, schema)


def correlation_with(
    rows: DataFrame,
    columns: Sequence[str],
    target: str = TARGET,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute `r` between the target and each of `columns`, per group."""
    return _correlate(rows, target, columns, {"column_name": columns}, by)


def signed_ranking(correlations: DataFrame) -> DataFrame:
    """Rank correlations with a target in descending order of `r`, with nulls last."""
    return correlations.withColumn(
        "rank", rank_by(round_for_ranking("r").desc(), "column_name")
    )


def rank_by_abs_correlation(correlations: DataFrame) -> DataFrame:
    """Rank correlations with a target by their absolute value `abs_r`."""
    ranked_df = signed_ranking(correlations.withColumn("r", F.abs("r")))
    return ranked_df.select("column_name", col("r").alias("abs_r"), "rank")


def with_seasonal_features(rows: DataFrame) -> DataFrame:
    """Add `SEASONAL_FEATURES`, the calendar columns that are candidates alongside the measures."""
    return rows.withColumns(
        {"hour": utc.hour_of_day(TIME), "month": utc.month_of_year(TIME)}
    )


def rank_features(
    rows: DataFrame, columns: Sequence[str], target: str = TARGET
) -> DataFrame:
    """Rank the non-target `columns`, hour and month by absolute correlation with the target."""
    candidates = [name for name in (*columns, *SEASONAL_FEATURES) if name != target]
    return rank_by_abs_correlation(
        correlation_with(with_seasonal_features(rows), candidates, target)
    )


def row_autocorrelation(
    rows: DataFrame,
    column: str = TARGET,
    lags: Sequence[int] = LAGS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute a column's autocorrelation at each row lag, in file order within each group.

    Rows with missing values still count towards the lag. Timestamps are ignored, so pairs can span
    time gaps and, without `by`, different cities.
    """
    lagged_df = with_row_lags(
        rows.select(*by, ROW_ID, column), ROW_ID, [column], lags, by
    )
    return _correlate(
        lagged_df, column, [lagged(column, lag) for lag in lags], {"lag": lags}, by
    )


def hourly_lag_correlation(
    rows: DataFrame,
    columns: Sequence[str],
    lags: Sequence[int] = LAGS,
    target: str = TARGET,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute `r` between the target and each column exactly `lag_hours` earlier at the same site.

    Rows are deduplicated by site and hour, keeping the last in file order. `by` lists the site
    columns to group by; without it, pairs from all sites are pooled.
    """
    lagged_df = with_hourly_lags(
        rows, list(dict.fromkeys([target, *columns])), columns, lags
    )
    column_names, lag_hours = zip(*product(columns, lags))
    labels = {"column_name": column_names, "lag_hours": lag_hours}
    return _correlate(
        lagged_df, target, list(map(lagged, column_names, lag_hours)), labels, by
    )
