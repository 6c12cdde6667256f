import os

import pytest

from spendtrace.operators.skew import MIN_HOT_ROWS_SETTING
from spendtrace.session import build_session, configured
from tests import example
from tests.awkward import EdgeCaseTables
from tests.support import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Tests are too short to benefit from the optimising JIT compiler or a concurrent GC.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC"
            ),
            "spark.checkpoint.dir": str(temp_dir / "scratch"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def hostile_session(spark):
    """Apply settings that must not affect results: unusual time zone, skew splits, no broadcasts."""
    overrides = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        MIN_HOT_ROWS_SETTING: "10",
    }
    with configured(spark, overrides):
        yield spark


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return os.path.join(data_root, "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), EdgeCaseTables().tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def example_dir(spark, tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("example"), example.TABLES)


@pytest.fixture
def answer(spark, tmp_path):
    """Return a helper that runs a query on the given table rows. Omitted tables are empty."""
    return lambda query, **tables: query(spark, write_data_folder(tmp_path, tables))
