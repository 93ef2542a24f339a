import os
from collections.abc import Callable, Iterator
from itertools import count

import pytest
from pyspark.sql import SparkSession

from tests.samples import edge_case_tables, write_tables
from tillstar.operators import joins, skew
from tillstar.session import build_session
from tillstar.sources import keyed_table
from tillstar.sources.files import write_record

# The tests run thousands of tiny jobs, so startup time matters more than peak throughput.
SHORT_JOB_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:+UseTransparentHugePages",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Shared SparkSession. Its time zone is deliberately far from UTC to expose results that depend on it."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(SHORT_JOB_JVM_OPTIONS),
        "spark.sql.ui.explainMode": "simple",
        "spark.buffer.pageSize": "1m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_tables() -> str:
    return sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    """Path to a dataset with enough sales to evaluate estimates and models."""
    return sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **edge_case_tables())


@pytest.fixture(scope="session")
def no_sales(tmp_path_factory) -> str:
    """Path to a dataset with populated dimension tables, an empty fact table and empty feeds."""
    dimensions = {
        name: rows
        for name, rows in edge_case_tables().items()
        if name.startswith("dim_")
    }
    return write_tables(tmp_path_factory.mktemp("no_sales"), **dimensions)


@pytest.fixture
def as_if_large(spark, monkeypatch) -> Iterator[None]:
    """Force the large-table code paths on small data: shuffle joins, salted joins and many sorted runs."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(skew, "ONE_TASK_BYTES", 0)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def tiny_splits(spark) -> Iterator[None]:
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.fixture
def stop_at_commit(monkeypatch) -> Callable[..., None]:
    """Return a function that fails the n-th upcoming batch after it writes its rows, just before or after commit."""

    def inject_failure(nth: int, recorded: bool = False) -> None:
        attempts = count(1)

        def write_or_fail(*args) -> None:
            should_fail = next(attempts) == nth
            if recorded or not should_fail:
                write_record(*args)
            if should_fail:
                raise OSError("stopped for the test")

        monkeypatch.setattr(keyed_table, "write_record", write_or_fail)

    return inject_failure
