"""Shared fixtures: the Spark session, snapshots and an empty lakehouse."""

import os
from pathlib import Path

import pytest

from hydrolake.session import session_builder
from hydrolake.sources.tables import gold_table, silver_table
from hydrolake.sources.zones import Lakehouse
from tests import odd_data
from tests.builders import write_snapshot
from tests.feed import StreamHarness


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session, deliberately not in UTC: no job may depend on the session's time zone."""
    session = (
        session_builder("hydrolake-tests")
        .master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_snapshot():
    """A snapshot with realistic data."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_snapshot(tmp_path_factory):
    """A small snapshot of edge cases: nulls, ties, duplicates, boundary values and malformed text."""
    return write_snapshot(tmp_path_factory.mktemp("odd"), **odd_data.generate_tables())


@pytest.fixture(scope="session")
def empty_snapshot(tmp_path_factory):
    """A snapshot with a risk model and operating units, but no events."""
    return write_snapshot(
        tmp_path_factory.mktemp("empty"),
        operating_units=odd_data.OPERATING_UNITS,
        risk_model=odd_data.RISK_MODEL,
    )


@pytest.fixture(params=["sample", "odd", "empty"])
def snapshot(request):
    """Parametrize a test over the sample, edge-case and empty snapshots."""
    return request.getfixturevalue(f"{request.param}_snapshot")


@pytest.fixture
def lakehouse(tmp_path):
    """An empty lakehouse."""
    return Lakehouse.under(str(tmp_path / "lake house"))


@pytest.fixture
def silver(spark, lakehouse):
    """The test lakehouse's Silver table."""
    return silver_table(spark, lakehouse.silver)


@pytest.fixture
def gold(spark, lakehouse):
    """The test lakehouse's Gold table."""
    return gold_table(spark, lakehouse.gold)


@pytest.fixture
def feed(spark, tmp_path):
    """A stream harness with an empty topic."""
    return StreamHarness(spark, tmp_path)
