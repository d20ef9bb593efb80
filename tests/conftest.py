import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from mandicast.session import build_session
from tests.awkward import write_edge_case_tables
from tests.support import INPUT_COLUMNS, collect_rows, table_rows, write_tables

ID_COLUMNS = "report_id trade_id reading_id candidate_id response_id request_id collector_id doc_id".split()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.getbasetemp() / "spark"
    spark_conf = {
        "spark.driver.memory": "6g",
        # The tests run many short jobs, for which the JVM's optimising compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(scratch_dir / "shared"),
        "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
        # Use a large UTC offset so tests catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def data_dir(sample_dir, awkward_dir, tmp_path_factory):
    """Return a directory containing the union of the sample and edge-case tables."""

    def offset_ids(row):
        return {
            name: value + 10**9 if name in ID_COLUMNS else value
            for name, value in row.items()
        }

    tables = {
        name: [
            *table_rows(sample_dir, name),
            *map(offset_ids, table_rows(awkward_dir, name)),
        ]
        for name in INPUT_COLUMNS
    }
    return write_tables(tmp_path_factory.mktemp("mixed"), **tables)


@pytest.fixture(scope="module")
def result_of(request, spark, data_dir):
    """Return a function mapping a test's ``job`` to its rows. A module's jobs run concurrently to use idle cores."""
    tests = (test for test in request.session.items if test.module is request.module)
    jobs = [
        test.callspec.params["job"]
        for test in tests
        if "result_of" in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        futures = {
            job: pool.submit(lambda job_fn: collect_rows(job_fn(spark, data_dir)), job)
            for job in jobs
        }
    return lambda job: futures[job].result()


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")
