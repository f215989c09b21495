"""Spark session and dataset fixtures. TEST_DATA_DIR points to the directory of sample tables."""

import os
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest
from pyspark.sql import SparkSession

from airloom.operators.slicing import HOT_ROWS_SETTING
from airloom.plans.network import Network
from airloom.session import build_session
from airloom.sources.scratch import CHECKPOINT_SETTING
from airloom.sources.warehouse import Warehouse
from tests import made_up

_MAX_CONCURRENT_QUERIES = 6


class DataSet(NamedTuple):
    """A directory of input tables and the Spark session used to read them."""

    spark: SparkSession
    folder: str


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "FATAL",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session that forces large-data code paths on small inputs, in an unusual time zone."""
    session = spark.newSession()
    session.conf.set(HOT_ROWS_SETTING, 200)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    session.conf.set("spark.sql.shuffle.partitions", 3)
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    return session


@pytest.fixture(scope="session")
def data_sets(spark, strained, tmp_path_factory):
    sample_dir = os.environ["TEST_DATA_DIR"]
    edge_case_dir = made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.edge_case_tables()
    )
    return {
        "tiny": DataSet(spark, f"{sample_dir}/sf0.001"),
        "small": DataSet(spark, f"{sample_dir}/sf0.01"),
        "awkward": DataSet(strained, edge_case_dir),
        "empty": DataSet(
            spark, made_up.write_tables(tmp_path_factory.mktemp("empty"), {})
        ),
    }


@pytest.fixture
def awkward_network(spark, data_sets):
    return Network.from_folder(spark, data_sets["awkward"].folder)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture(scope="module")
def started_queries(request, data_sets):
    """Run a test module's queries concurrently, since small Spark jobs are mostly idle."""

    def run_query(query, data_set):
        return query(*data_sets[data_set]).toArrow()

    module_tests = (
        item for item in request.session.items if item.module is request.module
    )
    marks = filter(
        None, (item.get_closest_marker("result_of") for item in module_tests)
    )
    pool = ThreadPoolExecutor(_MAX_CONCURRENT_QUERIES)
    yield {
        args: pool.submit(run_query, *args)
        for args in dict.fromkeys(m.args for m in marks)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, started_queries):
    """Return the result of the query in the test's `result_of` marker as an Arrow table."""
    return started_queries[request.node.get_closest_marker("result_of").args].result()
