import os
import tempfile

import pytest

from skytrack.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]", app_name="skytrack-tests", shuffle_partitions=4,
        extra={"spark.sql.adaptive.coalescePartitions.enabled": "true", "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="skytrack-test-checkpoint-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def tmp_folder() -> str:
    return tempfile.mkdtemp(prefix="skytrack-test-")
