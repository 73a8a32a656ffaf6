"""Shared helpers for preparing query inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from airshed.models.deployment import Scorer
from airshed.models.evaluation import RIDGE
from airshed.models.features import FEATURES, Holdout
from airshed.operators.joins import ensure_parallelism
from airshed.schema import FEEDS, TARGET
from airshed.sources.tables import read_observations, read_table


def read_response_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the response log, partitioned for parallel decoding, and the locations table."""
    log = ensure_parallelism(read_table(spark, data_dir, "api_responses"))
    return log, read_table(spark, data_dir, "locations")


def read_feed_readings(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return the stored readings, keyed by feed."""
    return {feed: read_table(spark, data_dir, f"{feed}_readings") for feed in FEEDS}


def save_ridge_model(spark: SparkSession, data_dir: str, model_dir: str) -> None:
    """Fit the ridge model on the observations' training split and save it with its city codes."""
    holdout = Holdout.of(read_observations(spark, data_dir))
    Scorer(RIDGE.fit(holdout.train, FEATURES, TARGET), holdout.codes).save(model_dir)
