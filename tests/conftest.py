import os
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import chdir
from pathlib import Path

import pytest

from airshed.models.evaluation import STANDARD_LEARNERS, fit_all
from airshed.models.features import Holdout
from airshed.operators import joins, lags, ordering, similarity
from airshed.session import build_session
from airshed.sources.tables import read_observations
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with a half-hour UTC offset and daylight saving time.

    It starts outside the repository, so that its Python workers cannot import the package.
    """
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
        # Test queries are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    with chdir(tmp_path_factory.mktemp("spark")):
        session = build_session("airshed-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def small_sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def standard_models(spark, small_sample_dir) -> Future:
    """Fit the five full-size standard models in the background (takes minutes, uses few cores)."""
    train = Holdout.of(read_observations(spark, small_sample_dir)).train
    return ThreadPoolExecutor(1).submit(fit_all, dict(STANDARD_LEARNERS), train)


@pytest.fixture(scope="session", autouse=True)
def head_start(request) -> None:
    """If any selected test needs the standard models, fit them while the other tests run."""
    if any("standard_models" in item.fixturenames for item in request.session.items):
        request.getfixturevalue("standard_models")


@pytest.fixture
def as_if_large(monkeypatch):
    """Force the large-input code paths (bucketing, blocking, salting and hubs) on small data."""
    monkeypatch.setattr(ordering, "SMALL_INPUT_ROWS", 0)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 10)
    monkeypatch.setattr(lags, "BLOCK_LENGTH", 7)
    monkeypatch.setattr(similarity, "CROWD", 2)
