import os
import uuid
from pathlib import Path

import pytest

from apptally.operators import components, skew
from apptally.schema import METRICS
from apptally.session import build_session
from apptally.sources.metrics_table import metrics_table
from tests.support import make_df


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a non-UTC time zone to expose time zone dependencies."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def as_if_large(monkeypatch):
    """Lower thresholds so small inputs take the code paths for skewed keys and large ID sets."""
    monkeypatch.setattr(skew, "CROWDED_ROWS", 1)
    monkeypatch.setattr(skew, "CROWDED_VALUES", 3)
    monkeypatch.setattr(skew, "BROADCAST_IDS", 0)
    monkeypatch.setattr(components, "LINKS_AT_ONCE", 200)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small inputs keep multiple partitions."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


@pytest.fixture(params=["small", "large"])
def any_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(params=["sf0.01", "odd"])
def data_set(request, data_root):
    """A plain data set, and one with extra nulls and repeats that is treated as if large."""
    data_dir = data_root / request.param
    if request.param == "odd":
        if not data_dir.exists():
            pytest.skip("no data set with extra nulls and repeats")
        request.getfixturevalue("as_if_large")
    return str(data_dir)


@pytest.fixture
def table_name():
    return f"table_{uuid.uuid4().hex}"


@pytest.fixture
def store(spark, table_name):
    """Return a factory that writes the given rows to a daily metrics table."""
    return lambda rows: metrics_table(spark, table_name).replace(
        make_df(spark, rows, METRICS)
    )
