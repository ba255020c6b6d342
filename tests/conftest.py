"""Fixtures shared by all tests."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from lakegauge.session import build_session
from lakegauge.sources.scratch import scratch_scope
from lakegauge.sources.store import Store
from tests.event_log import event_log_settings
from tests.odd_warehouse import write_edge_case_warehouse
from tests.tables import LARGE_SCALE_CONFIG, settings

# The tests run thousands of tiny jobs whose runtime is dominated by plan descriptions and checksums.
TEST_SPARK_CONFIG = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.ui.explainMode": "simple",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@pytest.fixture(scope="session")
def event_log_dir(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return tmp_path_factory.mktemp("events")


@pytest.fixture(scope="session")
def session(
    tmp_path_factory: pytest.TempPathFactory, event_log_dir: Path
) -> Iterator[SparkSession]:
    """Create a Spark session in a time zone with daylight saving to expose time zone bugs."""
    spark = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            **TEST_SPARK_CONFIG,
            **event_log_settings(event_log_dir),
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    yield spark
    spark.stop()


@pytest.fixture
def spark(session: SparkSession) -> Iterator[SparkSession]:
    with scratch_scope(session):
        yield session


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "results"))


@pytest.fixture
def database(spark: SparkSession) -> str:
    """Create a database in the session catalog and return its name."""
    name = f"project_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name}")
    return name


@pytest.fixture
def large_plans(spark: SparkSession) -> Iterator[None]:
    """Force the large-scale code paths on small inputs: salted joins and many partitions."""
    with settings(spark, LARGE_SCALE_CONFIG):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    warehouse_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_warehouse(warehouse_dir, seed=1)
    return str(warehouse_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory, sample_dir: str) -> str:
    """Write empty tables with the sample warehouse's schemas and return their directory."""
    warehouse_dir = tmp_path_factory.mktemp("empty")
    for table_path in Path(sample_dir).glob("*.parquet"):
        pq.write_table(
            pq.ParquetDataset(table_path).schema.empty_table(),
            warehouse_dir / table_path.name,
        )
    return str(warehouse_dir)


@pytest.fixture(params=["sample", "odd"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Provide the sample warehouse with default plans and the edge-case one with large-scale plans."""
    if request.param == "odd":
        request.getfixturevalue("large_plans")
    return request.getfixturevalue(f"{request.param}_dir")
