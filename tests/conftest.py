"""Shared fixtures for the Spark session and the input table directory."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from chalkline.jobs.warehouse import Warehouse
from chalkline.session import build_session
from tests.odd_tables import write_edge_case_tables

UNLOGGED_EVENTS = (
    "SparkListenerTaskStart",
    "SparkListenerTaskEnd",
    "SparkListenerStageSubmitted",
    "SparkListenerStageCompleted",
    "SparkListenerJobStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
)


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables", default="sf0.01", help="subfolder of TEST_DATA_DIR, or 'made-up'"
    )


@pytest.fixture(scope="session")
def event_log_dir(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Return the directory of the Spark event log, which records every executed plan."""
    return tmp_path_factory.mktemp("events")


@pytest.fixture(scope="session")
def spark(
    tmp_path_factory: pytest.TempPathFactory, event_log_dir: Path
) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
        "spark.checkpoint.dir": f"{base_dir}/shared",
        "spark.sql.warehouse.dir": f"{base_dir}/catalog",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": event_log_dir.as_uri(),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(UNLOGGED_EVENTS),
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("chalkline tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="module")
def new_plans(spark, event_log_dir):
    """Provide a function that yields plans run since its last call, including writes and streams."""
    [log_path] = event_log_dir.glob("local-*")
    with log_path.open("rb") as log_file:
        log_file.seek(log_path.stat().st_size)

        def read_new_plans():
            spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
            while (line := log_file.readline()).endswith(b"\n"):
                if (
                    line.startswith(b'{"Event"')
                    and b'"physicalPlanDescription"' in line
                ):
                    yield json.loads(line)["physicalPlanDescription"]
            log_file.seek(-len(line), 1)

        yield read_new_plans


@pytest.fixture(scope="session")
def made_up_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    tables_dir = tmp_path_factory.mktemp("odd-tables")
    write_edge_case_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session")
def data_dir(request: pytest.FixtureRequest) -> str:
    """Return the dataset directory chosen by --tables, unless an indirect parameter overrides it."""
    dataset = getattr(request, "param", None) or request.config.getoption("--tables")
    if dataset == "made-up":
        return request.getfixturevalue("made_up_dir")
    return os.path.join(os.environ["TEST_DATA_DIR"], dataset)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    """Return an empty warehouse at a relative path containing a space, to test path handling."""
    return Warehouse(spark, os.path.relpath(tmp_path / "new warehouse"))
