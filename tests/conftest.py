import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from payrisk.session import build_session
from tests.support import LARGE_INPUT_CONF, settings

SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "6g",
    # With only a few hundred rows, no code runs long enough to benefit from the optimizing JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=768m -XX:+UseParallelGC",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("payrisk-tests", "local[*]", SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force hot-key splitting and salting and disable estimate-based broadcasts, regardless of input size."""
    with settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return a data directory with enough fraud cases to evaluate a model on a holdout set."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
