import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests import awkward, comparing
from tillflow.session import build_session
from tillflow.storage.partitioned import PARTITION_HOURS_CONF_KEY

# Without Hadoop's native library, the defaults spawn several shell commands for every file.
FAST_CHECKPOINT_CONFIG = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a SparkSession with an unusual time zone and a space in its paths.

    Neither should affect any result.
    """
    root = tmp_path_factory.mktemp("spark") / "with space"
    config = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(root / "warehouse"),
        "spark.checkpoint.dir": str(root / "shared"),
        PARTITION_HOURS_CONF_KEY: "96",
        **FAST_CHECKPOINT_CONFIG,
    }
    session = build_session("tillflow tests", "local[*]", config)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def no_query_outlives_its_test(spark):
    yield
    for query in spark.streams.active:
        query.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 recordings."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def recording(data_root, tmp_path_factory) -> str:
    """Return the path to a copy of the smallest recording with edge-case rows added."""
    return awkward.write_recording(
        tmp_path_factory.mktemp("recording"), data_root / "sf0.001"
    )


@pytest.fixture(scope="session")
def database(recording):
    return comparing.connect_duckdb(recording)


@pytest.fixture
def table() -> str:
    """Return a table name unique to the test."""
    return f"table_{uuid.uuid4().hex}"


@pytest.fixture
def checkpoint(tmp_path) -> str:
    return str(tmp_path / "checkpoint")


@pytest.fixture(scope="module")
def _side_by_side():
    with ThreadPoolExecutor(4) as pool:
        yield pool, {}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(request, spark, _side_by_side):
    """Provide ``outcome(job)``, which returns ``job(session, **params)`` for a parametrized case.

    Small Spark jobs spend most of their time waiting, so the first call submits the job for all
    selected cases of the test to a thread pool, each with its own SparkSession.
    """
    pool, futures = _side_by_side

    def get_result(job):
        if request.node not in futures:
            for case in request.session.items:
                if case.function is request.function:
                    futures[case] = pool.submit(
                        job, spark.newSession(), **case.callspec.params
                    )
        return futures[request.node].result()

    return get_result
