import os
from pathlib import Path

import pytest

from emberbook.session import build_session
from tests import awkward
from tests.helpers import DataSet

# Datasets to run the jobs on: directories in TEST_DATA_DIR, "awkward" or "empty".
DEFAULT_DATA_SETS = "sf0.01,awkward" if "TEST_DATA_DIR" in os.environ else "awkward"
DATA_SETS = os.environ.get("TEST_DATA_SETS", DEFAULT_DATA_SETS).split(",")


def pytest_generate_tests(metafunc):
    if "data" in metafunc.fixturenames:
        metafunc.parametrize("data", DATA_SETS, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "emberbook tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a time zone with DST to expose time-zone-dependent timestamp arithmetic.
            "spark.sql.session.timeZone": "Europe/Oslo",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data(request, spark, tmp_path_factory):
    """Return the input dataset, parametrized over ``DATA_SETS``."""
    if request.param in ("awkward", "empty"):
        tables = awkward.TABLES if request.param == "awkward" else {}
        return DataSet.build(spark, tmp_path_factory.mktemp(request.param), **tables)
    data_dir = Path(os.environ["TEST_DATA_DIR"]) / request.param
    return DataSet(spark, data_dir, tmp_path_factory.mktemp("outputs"))


@pytest.fixture(scope="session")
def large_data(spark, tmp_path_factory):
    """Return a dataset large enough to measure the accuracy of models and estimates."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    data_dir = Path(os.environ["TEST_DATA_DIR"]) / "sf0.1"
    return DataSet(spark, data_dir, tmp_path_factory.mktemp("outputs"))


@pytest.fixture
def build(spark, tmp_path_factory):
    """Return a factory that builds a dataset from per-table rows. Omitted tables are empty."""
    return lambda **tables: DataSet.build(
        spark, tmp_path_factory.mktemp("tables"), **tables
    )


@pytest.fixture
def setting(spark):
    """Override Spark session config for one test and restore it on teardown."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_tasks(setting):
    """Disable partition coalescing and auto-broadcast so small inputs run like large ones."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
