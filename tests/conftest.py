import os
from pathlib import Path

import pytest

from quotemill.session import build_session
from tests import markets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": 8,
            "spark.checkpoint.dir": tmp_path_factory.mktemp("shared"),
            "spark.driver.memory": "4g",
            # Use a zone with a half-hour offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kolkata",
            # These settings reduce overhead for the thousands of tiny queries in the suite.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": 5000,
            "spark.sql.leafNodeDefaultParallelism": 2,
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(settings):
    """Disable automatic broadcast joins."""
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the generated market dataset of a few hundred tickers."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return markets.write_market(
        tmp_path_factory.mktemp("awkward"), markets.generate_edge_case_market()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return markets.write_market(tmp_path_factory.mktemp("empty"), {})
