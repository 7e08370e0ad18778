import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from gaugecast.session import BROADCAST_BYTES, ROWS_PER_TASK, build_session
from gaugecast.workspace import SHARED_FOLDER_KEY
from tests.odd_tables import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """A session whose time zone has a DST transition within the test data, to expose any reliance on local time.

    Python workers exclude the working directory from their path, so as on a cluster they cannot import this package.
    Failed tasks are retried once.
    """
    settings = {
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        "spark.master": "local[8,2]",
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session(8, settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(SHARED_FOLDER_KEY, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder with the sample tables")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(tiny, tmp_path_factory) -> str:
    return write_tables(make_edge_case_tables(), tmp_path_factory.mktemp("odd"), tiny)


@pytest.fixture(scope="session")
def cramped(spark) -> SparkSession:
    """A session with thresholds low enough that small tables exercise the code paths for skewed keys."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK, "150")
    session.conf.set(BROADCAST_BYTES, "0")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(scope="session")
def pool() -> Iterator[ThreadPoolExecutor]:
    """A thread pool for running small jobs concurrently, since query planning dominates their runtime."""
    executor = ThreadPoolExecutor(6)
    yield executor
    executor.shutdown(cancel_futures=True)
