import os
import uuid
from contextlib import ExitStack
from pathlib import Path

import pytest

from doseline.lake.catalog import Lake
from doseline.session import build_session
from tests.awkward_data import write_data_set
from tests.support import LARGE_SCALE_CONF, configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "6g",
        # The tests run many short jobs, which the JVM's optimising JIT compiler only slows down.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with DST transitions to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Europe/London",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> Path:
    return write_data_set(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> Path:
    return write_data_set(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value for the duration of one test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(configured(spark, {key: value}))


@pytest.fixture
def as_if_large(spark):
    with configured(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(
        spark, str(tmp_path / "lake"), prefix=f"test_{uuid.uuid4().hex[:8]}_"
    ).bootstrap()
