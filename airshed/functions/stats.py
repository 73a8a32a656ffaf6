"""Aggregate expressions that handle constant and empty input safely.

Merging partial aggregates can leave a constant column with a variance just above zero, so
constant columns are always detected by comparing the minimum with the maximum.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    covar_pop,
    signum,
    sqrt,
    stddev_pop,
    stddev_samp,
    try_divide,
    var_pop,
    when,
)

# Relative errors within this tolerance are floating-point noise, so predictions count as exact.
_ROUNDING_TOLERANCE = 1e-12


def has_multiple_values(value: Column) -> Column:
    """Check whether the group has at least two distinct values; null if it has no values."""
    return F.min(value) < F.max(value)


def sample_std(value: Column) -> Column:
    """Compute the sample standard deviation: null if n < 2, exactly 0 for constant input."""
    return when(has_multiple_values(value), stddev_samp(value)).when(
        count(value) > 1, 0.0
    )


def pearson(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation, or null if either column is constant.

    Both columns must be null on the same rows. Spark's built-in `corr` is avoided because it
    raises on a constant column in ANSI mode.
    """
    r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(
        has_multiple_values(x) & has_multiple_values(y),
        when(F.abs(r) > 1, signum(r)).otherwise(r),
    )


def error_metrics(actual: Column, prediction: Column) -> list[Column]:
    """Compute `n`, `mean_error`, `mae`, `rmse` and `r2` over rows with a non-null prediction.

    For a constant target, `r2` is 1 if the predictions are exact and 0 otherwise.
    """
    error = prediction - actual
    scored_actual = when(prediction.isNotNull(), actual)
    mse = avg(error * error)
    is_exact = sqrt(mse) <= _ROUNDING_TOLERANCE * F.abs(F.max(scored_actual))
    r2 = when(
        has_multiple_values(scored_actual), 1 - try_divide(mse, var_pop(scored_actual))
    )
    return [
        count(error).alias("n"),
        avg(error).alias("mean_error"),
        avg(F.abs(error)).alias("mae"),
        sqrt(mse).alias("rmse"),
        r2.otherwise(is_exact.cast("double")).alias("r2"),
    ]


def round_for_ranking(value: Column | str) -> Column:
    """Round to nine decimals so that floating-point summation order cannot break ties."""
    return F.round(value, 9)
