import os
from pathlib import Path

import pytest

from aerotally.session import BROADCAST_BYTES, ROWS_PER_TASK, build_session
from tests import awkward
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[8]", {"spark.sql.shuffle.partitions": "4", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained(spark):
    """Return a factory for sessions that force large-scale code paths on small data: no broadcasts, hot keys split."""

    def new_session():
        session = spark.newSession()
        session.conf.set(BROADCAST_BYTES.key, -1)
        session.conf.set(ROWS_PER_TASK.key, 9)
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
        session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
        return session

    return new_session


@pytest.fixture(params=["broadcast", "shuffled"])
def either_way(request, spark, strained):
    return spark if request.param == "broadcast" else strained()


def _sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_data():
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return _sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=7))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data(tmp_path_factory):
    """Return a function that writes rows, keyed by table name, to a temporary data directory."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("data"), **tables)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")
