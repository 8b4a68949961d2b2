"""Fixtures shared by all tests."""

import os

import pytest
from pyspark import cloudpickle

from tests import doubles
from tests.awkward_tables import write_edge_case_tables
from tests.results import record_plans
from topicloom.session import build_session
from topicloom.sources.folders import Folder
from topicloom.sources.warehouse import Warehouse, scratch_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        # The tests run many short jobs, which finish faster with only the C1 JIT compiler enabled.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Results must not depend on the session time zone, so use one with a large UTC offset.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("topicloom-tests", "local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(samples):
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(samples):
    return os.path.join(samples, "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark):
    return scratch_warehouse(spark, "test")


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "out put"))


@pytest.fixture
def calls(tmp_path):
    return doubles.CallLog(tmp_path / "calls.jsonl")


@pytest.fixture
def settings(spark):
    """Sets ``spark.topicloom.*`` settings for one test."""
    keys = []

    def set_conf(values):
        for name, value in values.items():
            keys.append(f"spark.topicloom.{name}")
            spark.conf.set(keys[-1], value)

    yield set_conf
    for key in keys:
        spark.conf.unset(key)


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins, so joins are planned as if every table were large."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def plans(monkeypatch):
    return record_plans(monkeypatch)


@pytest.fixture
def crash(monkeypatch):
    """Make the next append to a table fail, just before or just after its rows are written."""

    def inject_failure(table, after=False):
        original_append = Warehouse.append
        pending_failures = [True]

        def failing_append(warehouse, target, df, **partition):
            should_fail = (
                target.name == table.name
                and pending_failures
                and pending_failures.pop()
            )
            if after or not should_fail:
                original_append(warehouse, target, df, **partition)
            if should_fail:
                raise OSError("crash made by the test")

        monkeypatch.setattr(Warehouse, "append", failing_append)

    return inject_failure


def pytest_configure():
    cloudpickle.register_pickle_by_value(doubles)
