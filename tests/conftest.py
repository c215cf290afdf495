import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from backshelf.operators.joins import BROADCAST_BYTES_SETTING, ROWS_PER_SALT_SETTING
from backshelf.session import build_session
from tests.odd_shop import generate_edge_case_tables
from tests.support import write_tables

CONCURRENT_QUERIES = 6


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # Generated classes are too short-lived in tests to benefit from the optimizing (C2) JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def huge_spark(spark):
    """Return a session that forces large-table code paths: salted keys, no broadcasts, no partition coalescing."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, "-1")
    session.conf.set(ROWS_PER_SALT_SETTING, "20")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory):
    """Write small tables of edge-case rows and return their directory."""
    return write_tables(
        tmp_path_factory.mktemp("odd_shop"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def cases(spark, huge_spark, odd_shop, tmp_path_factory):
    """Map each query test case to its Spark session and data directory."""
    return {
        "sample": (spark, str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")),
        "odd": (spark, odd_shop),
        "huge": (huge_spark, odd_shop),
        "empty": (spark, write_tables(tmp_path_factory.mktemp("empty_shop"))),
    }


@pytest.fixture(scope="module")
def started_queries(request, cases):
    """Run the queries for a module's selected tests concurrently, since a single query leaves most cores idle."""

    def run_query(query, case):
        return query(*cases[case]).toArrow()

    tests = [
        item
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    ]
    query_cases = [
        (test.callspec.params["query"], test.callspec.params["case"]) for test in tests
    ]
    with ThreadPoolExecutor(CONCURRENT_QUERIES) as pool:
        yield {key: pool.submit(run_query, *key) for key in dict.fromkeys(query_cases)}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(started_queries, query, case):
    """Return the query result for the current test case as an Arrow table."""
    return started_queries[query, case].result()


@pytest.fixture
def shop(cases, case):
    """Return the data directory for the current test case."""
    return cases[case][1]
