"""Build datasets for day-ahead forecasts of a site's index from current and lagged features."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from airshed.functions import utc
from airshed.models.encoding import fit_city_codes
from airshed.models.features import FEATURES, with_features
from airshed.models.splitting import Timeline, train_size
from airshed.operators.lags import HOUR_INDEX, lagged, lead_column, with_hourly_lags
from airshed.schema import CITY, MEASURES, TARGET, TIME
from airshed.workspace import materialize

HORIZON_HOURS = 24
# Maps each lagged target feature to its lag in hours.
EARLIER_INDEX = {f"{TARGET}_{hours}h_earlier": hours for hours in (1, 3, 6, 12, 24)}
FORECAST_FEATURES = (*FEATURES, TARGET, *EARLIER_INDEX)
ACTUAL = "actual"


@dataclass(frozen=True)
class ForecastSets:
    """Hourly site rows with complete `FORECAST_FEATURES`, plus `target_time` and `actual`.

    The cutoff is the timestamp at which the last 20% of observations begin. `train` holds rows
    whose label was known before the cutoff; `future` holds the rows to forecast, at or after it.
    """

    train: DataFrame
    future: DataFrame

    @classmethod
    def of(
        cls, observations: DataFrame, horizon_hours: int = HORIZON_HOURS
    ) -> "ForecastSets":
        """Build both sets, deduplicating by site and hour to keep the last row in file order."""
        timeline = Timeline(observations)
        cutoff = timeline.time_at(train_size(timeline.n_rows))
        lags = list(EARLIER_INDEX.values())
        lagged_df = with_hourly_lags(
            observations, MEASURES, [TARGET], lags, leads=[horizon_hours]
        )
        forecast_cols = {
            name: lagged(TARGET, lag) for name, lag in EARLIER_INDEX.items()
        }
        forecast_cols[ACTUAL] = lead_column(TARGET, horizon_hours)
        forecast_cols["target_time"] = utc.hour_start(col(HOUR_INDEX) + horizon_hours)
        features_df = materialize(
            with_features(
                lagged_df.withColumns(forecast_cols), fit_city_codes(observations)
            )
            .select(CITY, TIME, "target_time", *FORECAST_FEATURES, ACTUAL)
            .dropna(subset=FORECAST_FEATURES)
        ).rows
        train = features_df.filter(col("target_time") < cutoff).dropna(subset=ACTUAL)
        return cls(train, features_df.filter(col(TIME) >= cutoff))
