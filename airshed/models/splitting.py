"""Chronological train/test splits: train on earlier rows and test on later ones.

A split is a predicate that compares each row with the first test row. Daily row counts locate the
cutoff day, and only that day is sorted, which avoids a global sort or shuffle of the table.
"""

from bisect import bisect_right
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from airshed.functions import utc
from airshed.operators.joins import join_lookup
from airshed.operators.ordering import row_at, with_position
from airshed.schema import CITY, ROW_ID, TIME
from airshed.workspace import materialize

TRAIN_FRACTION = Fraction(4, 5)
CHRONOLOGICAL_ORDER = (TIME, CITY, ROW_ID)
IS_TRAIN = "is_train"


def train_size(n_rows: int, train_fraction: Fraction = TRAIN_FRACTION) -> int:
    return int(n_rows * train_fraction)


class Timeline:
    """Positional index over rows ordered by time, city and row id. Stores one row count per day."""

    def __init__(self, rows: DataFrame):
        self._keys = rows.select(*CHRONOLOGICAL_ORDER)
        self._days = sorted(self._keys.groupBy(utc.day_index(TIME)).count().collect())
        self._starts = [0, *accumulate(count for _, count in self._days)]
        self.n_rows = self._starts[-1]

    def is_before(self, position: int) -> Column:
        """Return a predicate that matches the first `position` rows."""
        if position >= self.n_rows:
            return lit(True)
        time, city, row_id = self._row_at(position)
        tiebreaker = (col(CITY) < city) | ((col(CITY) == city) & (col(ROW_ID) < row_id))
        return (col(TIME) < time) | ((col(TIME) == time) & tiebreaker)

    def is_train(self, train_fraction: Fraction = TRAIN_FRACTION) -> Column:
        return self.is_before(train_size(self.n_rows, train_fraction))

    def time_at(self, position: int) -> Column:
        """Return the timestamp at a zero-based position, or null if there is no such row."""
        return self._row_at(position)[0] if position < self.n_rows else lit(None)

    def _row_at(self, position: int) -> tuple[Column, str, int]:
        index = bisect_right(self._starts, position) - 1
        day, n_rows = self._days[index]
        day_df = self._keys.filter(utc.in_day_range(TIME, day, day))
        row_df = row_at(
            day_df, CHRONOLOGICAL_ORDER, position - self._starts[index], n_rows
        )
        [(micros, city, row_id)] = row_df.select(
            unix_micros(TIME), CITY, ROW_ID
        ).collect()
        return timestamp_micros(lit(micros)), city, row_id


def split_each_city(
    rows: DataFrame, train_fraction: Fraction = TRAIN_FRACTION
) -> DataFrame:
    """Add `is_train`, flagging the earliest `train_fraction` of each city's rows."""
    city_window = Window.partitionBy(CITY)
    count, offset = col("count"), col("offset")
    n_train = floor(
        F.sum(count).over(city_window)
        * train_fraction.numerator
        / train_fraction.denominator
    )
    n_preceding = F.sum(count).over(city_window.orderBy("day_index")) - count
    keys_df = rows.select(*CHRONOLOGICAL_ORDER, utc.day_index(TIME).alias("day_index"))
    cutoff_days = materialize(
        keys_df.groupBy(CITY, "day_index")
        .count()
        .withColumn("offset", n_train - n_preceding)
        .filter((offset >= 0) & (offset < count))
    )
    n_rows = cutoff_days.rows.agg(F.sum(count)).first()[0] or 0
    candidates_df = join_lookup(keys_df, cutoff_days, [CITY, "day_index"])
    cutoffs = materialize(
        with_position(candidates_df, [TIME, ROW_ID], [CITY], n_rows=n_rows)
        .filter(col("position") == offset)
        .select(CITY, struct(TIME, ROW_ID).alias("_cut"))
    )
    is_train = isnull("_cut") | (struct(TIME, ROW_ID) < col("_cut"))
    return (
        join_lookup(rows, cutoffs, [CITY], "left")
        .withColumn(IS_TRAIN, is_train)
        .drop("_cut")
    )
