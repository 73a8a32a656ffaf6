"""Tests for the query plan that builds the forecasting datasets."""

from airshed.models import forecasting
from airshed.sources.tables import read_observations
from airshed.workspace import materialize


def test_readings_are_shuffled_once(spark, awkward_dir, monkeypatch, capsys):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    monkeypatch.setattr(forecasting, "materialize", explain_and_materialize)
    forecasting.ForecastSets.of(read_observations(spark, awkward_dir))
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
