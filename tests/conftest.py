import os
import uuid

import pytest
from pyspark import cloudpickle

import tests
from seismolake.session import build_session, session_settings
from seismolake.sources.catalog import create_database

pytest.register_assert_rewrite("tests.comparison")
# Fake transports and endpoints run in Python workers, which cannot import the tests package.
cloudpickle.register_pickle_by_value(tests)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a half-hour UTC offset to expose time-zone-dependent results."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def many_tasks(spark):
    """Disable AQE coalescing so small shuffles keep all eight partitions, as large ones would."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def database(spark, tmp_path) -> str:
    name = f"test_{uuid.uuid4().hex}"
    create_database(spark, name, str(tmp_path / "database"))
    return name
