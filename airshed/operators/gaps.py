"""Hourly coverage and gap detection for time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_or,
    call_function,
    col,
    concat,
    getbit,
    inline,
    lag,
    length,
    lit,
    sequence,
    transform,
)

from airshed.functions import utc
from airshed.schema import SITE, TIME


def daily_hour_masks(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return a bitmask `hours` per series and `day` index, with bit h set if hour h has a row.

    Partial aggregation collapses each day's rows, including duplicates, before the shuffle.
    """
    hour_bit = call_function("shiftleft", lit(1), utc.hour_of_day(TIME))
    return rows.groupBy(*by, utc.day_index(TIME).alias("day")).agg(
        bit_or(hour_bit).alias("hours")
    )


def hourly_gaps(rows: DataFrame, by: Sequence[str] = SITE) -> DataFrame:
    """Return the first missing hour, last missing hour and length of each gap within a series."""
    day_start = col("day").cast("long") * utc.HOURS_PER_DAY
    hours_of_day = sequence(lit(0), lit(utc.HOURS_PER_DAY - 1))
    observed_hours = transform(
        F.filter(hours_of_day, lambda hour: getbit("hours", hour) == 1),
        lambda hour: day_start + hour,
    )
    last_observed_hour = day_start + length(F.bin("hours")) - 1
    days = daily_hour_masks(rows, by).select(
        *by,
        observed_hours.alias("later"),
        lag(last_observed_hour)
        .over(Window.partitionBy(*by).orderBy("day"))
        .alias("previous"),
    )
    earlier, later = col("earlier"), col("later")
    return (
        days.withColumn("earlier", concat(array("previous"), later))
        .select(*by, inline(arrays_zip("earlier", "later")))
        .filter(later - earlier > 1)
        .select(
            *by,
            utc.hour_start(earlier + 1).alias("gap_start"),
            utc.hour_start(later - 1).alias("gap_end"),
            (later - earlier - 1).alias("n_hours"),
        )
    )
