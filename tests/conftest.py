import os
from pathlib import Path

import pytest

from ridetally.session import local_session
from ridetally.warehouse.tables import Warehouse
from tests.awkward_tables import write_tables


@pytest.fixture(scope="session", autouse=True)
def spark():
    # Python workers need to import the library and the tests' network stub.
    repo_root = str(Path(__file__).parents[1])
    session = local_session(
        8, memory="4g", overrides={"spark.executorEnv.PYTHONPATH": repo_root}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the generated transit network sample data."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Return a directory of small tables that consist mostly of edge cases."""
    return write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Return a directory in which every table exists but is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so small shuffles use multiple tasks, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
