import os
from pathlib import Path

import pytest

from readloom.session import build_session
from readloom.sources.schemas import TABLES
from tests import simulation
from tests.builders import write_dataset
from tests.model import ReferenceModel

# Planning short stages dominates test time, so limiting the JVM to the C1 JIT compiler greatly reduces overhead.
_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session(os.environ.get("TEST_MASTER", "local[*]"), _SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark SQL settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def data_dir():
    """The folder that holds the datasets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def simulated(spark, tmp_path_factory):
    """Write a small dataset with injected variants and edge-case rows, and return its directory."""
    return write_dataset(tmp_path_factory.mktemp("simulated"), simulation.tables())


@pytest.fixture(scope="session")
def model(simulated):
    """Return the brute-force reference implementation of the queries over the simulated dataset."""
    return ReferenceModel.load(simulated, TABLES)
