"""Shared fixtures for Spark sessions and test data folders."""

import os
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pytest
from pyspark.sql import SparkSession

from reelmart import settings
from reelmart.session import get_session
from reelmart.sources.tables import Tables
from tests.made_up import write_tables
from tests.odd_tables import generate_edge_case_tables

# Low thresholds that make tiny datasets exercise the code paths meant for very large tables.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    settings.BROADCAST_BYTES.key: -1,
    settings.HOT_KEY_ROWS.key: 15,
    settings.RECORDS_PER_FILE.key: 20,
    settings.EDGES_PER_RELAY.key: 6,
    settings.WIDE_VISITOR_VIDEOS.key: 4,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = get_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # Tiny jobs don't benefit from the optimising JIT compiler, and Hadoop spawns a process per file it creates.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            " -Djdk.lang.Process.launchMechanism=VFORK",
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "2",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_spark(spark) -> SparkSession:
    """Return a session that treats every table as large and uses a time zone far from UTC."""
    session = spark.newSession()
    for key, value in LARGE_SCALE_CONF.items():
        session.conf.set(key, value)
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture(params=["spark", "large_spark"])
def any_spark(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


class JobInput(NamedTuple):
    spark: SparkSession
    data_dir: str


@pytest.fixture(
    params=[
        ("spark", "medium_dir"),
        ("large_spark", "odd_dir"),
        ("spark", "empty_dir"),
    ],
    ids="-".join,
)
def any_data(request) -> JobInput:
    """Return job arguments for each scenario: the shared dataset, edge cases treated as large, and empty tables."""
    return JobInput(*map(request.getfixturevalue, request.param))


@pytest.fixture
def make_data(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes rows, keyed by table name, to a new data folder. Omitted tables are empty."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("data"), **rows_by_table
    )


@pytest.fixture
def make_tables(spark, make_data) -> Callable[..., Tables]:
    return lambda **rows_by_table: Tables(spark, make_data(**rows_by_table))
