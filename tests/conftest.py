import os

import pytest

from carehouse.session import build_session
from carehouse.snapshot import RUN_TIME_VARIABLE
from carehouse.sources.warehouse import Warehouse
from tests.messy import generate_messy_tables
from tests.support import sample_dir, write_snapshot

# Pin the run time to the timestamp that the SQL statements assume.
os.environ[RUN_TIME_VARIABLE] = "2025-12-31T06:00:00+00:00"

# The suite runs hundreds of tiny jobs, so fast JIT compilation matters more than peak throughput.
TEST_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.artifact.isolation.enabled": "false",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", TEST_SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    return write_snapshot(
        tmp_path_factory.mktemp("messy"), generate_messy_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def sample():
    return sample_dir("sf0.001")
