import os
from pathlib import Path

import pytest

from jobloom.session import create_local_session, scoped_settings
from tests.awkward_tables import generate_edge_case_rows
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session in a time zone far from UTC to expose time zone dependencies."""
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
    }
    session = create_local_session(settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    """Provide the sample or edge-case tables, forcing large-data code paths for the latter."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def as_if_large(spark):
    """Simulate large-data plans by disabling automatic broadcast joins and partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
    }
    with scoped_settings(spark, settings):
        yield
