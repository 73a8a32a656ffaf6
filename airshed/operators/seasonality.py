"""Daily, hourly and monthly patterns. All periods are UTC."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_from_unix_date,
    explode,
    lead,
    least,
    row_number,
    sequence,
    try_divide,
    when,
)

from airshed.functions import utc
from airshed.functions.missing import nan_to_null
from airshed.functions.stats import round_for_ranking
from airshed.operators.reshape import to_long_format, with_column_names
from airshed.schema import CITY, TARGET, TIME

# The AQI and the measures suspected of driving its daily peak.
CYCLE_MEASURES = (TARGET, "pm2_5", "o3", "wind_speed")

_PEAK_TOLERANCE = 1e-9


def mean_and_count(measure: str) -> list[Column]:
    """Return the `mean_<measure>` and `n_obs` aggregate expressions, ignoring nulls and NaNs."""
    value = nan_to_null(measure)
    return [avg(value).alias(f"mean_{measure}"), F.count(value).alias("n_obs")]


def daily_means(
    rows: DataFrame, measure: str = TARGET, by: Sequence[str] = (CITY,)
) -> DataFrame:
    """Resample each group to daily means. Missing days within its date range get a null mean."""
    value = nan_to_null(measure)
    return daily_means_of_totals(
        rows, value, value.isNotNull().cast("int"), f"mean_{measure}", by
    )


def daily_means_of_totals(
    rows: DataFrame,
    total: Column,
    count: Column,
    name: str,
    by: Sequence[str] = (CITY,),
) -> DataFrame:
    """Compute `daily_means` from pre-aggregated rows, where `total` is a sum of `count` values."""
    day = col("day")
    daily = rows.groupBy(*by, utc.day_index(TIME).alias("day")).agg(
        try_divide(F.sum(total), F.sum(count)).alias("mean"),
        F.sum(count).alias("n_obs"),
    )
    # Fill gaps by exploding each day up to the next one present, which avoids a calendar join.
    gap_end = coalesce(lead(day).over(Window.partitionBy(*by).orderBy(day)) - 1, day)
    is_original_day = col("emitted") == day
    return (
        daily.withColumn("until", gap_end)
        .withColumn("emitted", explode(sequence(day, "until")))
        .select(
            *by,
            date_from_unix_date("emitted").alias("obs_date"),
            when(is_original_day, col("mean")).alias(name),
            when(is_original_day, col("n_obs")).otherwise(0).alias("n_obs"),
        )
    )


def hourly_means(
    rows: DataFrame, measures: Sequence[str] = CYCLE_MEASURES, by: Sequence[str] = ()
) -> DataFrame:
    """Return the row count and each measure's mean per group and hour of day."""
    return rows.groupBy(*by, utc.hour_of_day(TIME).alias("hour")).agg(
        F.count("*").alias("n_rows"),
        *[avg(nan_to_null(name)).alias(f"mean_{name}") for name in measures],
    )


def monthly_means(
    rows: DataFrame, measure: str = TARGET, by: Sequence[str] = ()
) -> DataFrame:
    """Return the measure's mean per group and month of the year, across all years."""
    return rows.groupBy(*by, utc.month_of_year(TIME).alias("month")).agg(
        *mean_and_count(measure)
    )


def peak_hours(rows: DataFrame, measures: Sequence[str] = CYCLE_MEASURES) -> DataFrame:
    """Return the hour with the highest mean per city and measure, and its gap to the AQI peak.

    Ties resolve to the earliest hour.
    """
    means = hourly_means(rows, measures, [CITY]).toDF(CITY, "hour", "n_rows", *measures)
    value = col("value")
    peak = col("peak_mean")
    hour = col("peak_hour")
    peaks = (
        to_long_format(means, measures, [CITY, "hour"])
        .transform(with_column_names, measures)
        .repartition(CITY)
        .withColumn(
            "peak_mean", F.max(value).over(Window.partitionBy(CITY, "column_name"))
        )
        .filter(peak - value <= _PEAK_TOLERANCE * F.abs(peak))
        .groupBy(CITY, "column_name")
        .agg(F.min("hour").alias("peak_hour"), F.max(peak).alias("peak_mean"))
    )
    aqi_peak_hour = F.max(when(col("column_name") == TARGET, hour)).over(
        Window.partitionBy(CITY)
    )
    hour_diff = F.abs(hour - aqi_peak_hour)
    return peaks.withColumn(
        "hours_from_aqi_peak", least(hour_diff, utc.HOURS_PER_DAY - hour_diff)
    )


def top_cities_by_month(
    rows: DataFrame, top_n: int, measure: str = TARGET
) -> DataFrame:
    """Return the `top_n` cities by the measure's mean in each calendar month."""
    means = (
        rows.dropna(subset=[measure])
        .groupBy(utc.month_start(TIME).alias("month_start"), CITY)
        .agg(*mean_and_count(measure))
    )
    # Filtering on the rank lets Spark keep only each task's top rows before the shuffle.
    rank_window = Window.partitionBy("month_start").orderBy(
        round_for_ranking(f"mean_{measure}").desc(), CITY
    )
    return means.select(
        "month_start",
        CITY,
        row_number().over(rank_window).alias("rank"),
        f"mean_{measure}",
        "n_obs",
    ).filter(col("rank") <= top_n)
