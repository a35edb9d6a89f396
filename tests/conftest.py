"""Fixtures shared by all tests."""

import os
from contextlib import ExitStack
from itertools import count
from pathlib import Path

import pytest

from coverdesk.session import build_session
from coverdesk.sinks.folders import Folder
from tests.builders import write_tables
from tests.rough_tables import write_dirty_tables
from tests.running import NO_BROADCAST_CONF, changed_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        # The JVM's optimising JIT compiler isn't worth its overhead for hundreds of tiny jobs.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset with daylight saving time to expose time zone dependencies.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("coverdesk tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(changed_settings(spark, settings))


@pytest.fixture
def no_broadcasts(configure):
    configure(NO_BROADCAST_CONF)


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(small_dir, tmp_path_factory):
    return write_dirty_tables(small_dir, tmp_path_factory.mktemp("rough"))


@pytest.fixture
def inputs(tmp_path):
    """Return a factory that writes tables to a new input folder; omitted tables are empty."""
    counter = count()
    return lambda **tables: write_tables(tmp_path / f"input{next(counter)}", tables)


@pytest.fixture
def output(spark, tmp_path):
    return Folder(spark, str(tmp_path / "output"))
