"""Model inputs: twenty unscaled features from the same hour as the target."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr

from airshed.functions import utc
from airshed.functions.missing import nan_to_null
from airshed.models.encoding import CITY_CODE, fit_city_codes, with_city_codes
from airshed.models.splitting import IS_TRAIN, TRAIN_FRACTION, Timeline
from airshed.schema import COORDINATES, MEASURES, PREDICTORS, TIME
from airshed.workspace import Sized, run_concurrently

CALENDAR_FEATURES = ("hour", "day", "day_of_week", "month")
LOCAL_FEATURES = (*COORDINATES, *PREDICTORS, *CALENDAR_FEATURES)
FEATURES = (CITY_CODE, *LOCAL_FEATURES)


def with_local_features(df: DataFrame) -> DataFrame:
    """Add the calendar features and convert NaN to null, without imputation or scaling."""
    measures = {name: nan_to_null(name) for name in MEASURES if name in df.columns}
    return df.withColumns(measures | utc.calendar_parts(TIME))


def with_features(df: DataFrame, city_codes: Sized) -> DataFrame:
    return with_city_codes(with_local_features(df), city_codes)


def is_complete() -> Column:
    """Return a predicate for rows with no missing measures. Apply `with_local_features` first."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in MEASURES))


@dataclass(frozen=True)
class Holdout:
    """Feature rows split chronologically by an `is_train` flag, with their city code lookup.

    The split is computed over all rows. Rows with missing measures are filtered out afterwards.
    """

    rows: DataFrame
    codes: Sized

    @classmethod
    def of(
        cls, observations: DataFrame, train_fraction: Fraction = TRAIN_FRACTION
    ) -> "Holdout":
        results = run_concurrently(
            observations.sparkSession,
            {
                "codes": lambda: fit_city_codes(observations),
                "is_train": lambda: Timeline(observations).is_train(train_fraction),
            },
        )
        split_df = observations.withColumn(IS_TRAIN, results["is_train"])
        return cls(with_features(split_df, results["codes"]), results["codes"])

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(col(IS_TRAIN) & is_complete())

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(~col(IS_TRAIN) & is_complete())

    def sizes(self) -> dict[str, int]:
        """Count the rows used and the rows dropped for missing values in each split."""
        is_train = col(IS_TRAIN)
        complete = is_complete()
        counts = self.rows.agg(
            count_if(is_train & complete).alias("n_train"),
            count_if(~is_train & complete).alias("n_test"),
            count_if(is_train & ~complete).alias("n_train_dropped"),
            count_if(~is_train & ~complete).alias("n_test_dropped"),
        )
        return counts.first().asDict()
