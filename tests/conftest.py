"""Shared fixtures for the Spark session and the test data directories."""

import os
from pathlib import Path

import pytest

from reelsift.session import build_session
from reelsift.sources.schemas import SCHEMAS
from tests.support.odd_rows import write_edge_case_tables
from tests.support.settings import spark_settings
from tests.support.tables import append_rows, read_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        # An unusual UTC offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Directory with a dataset large enough to train the models."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory) -> str:
    """Directory with the small dataset plus handwritten edge-case rows and hot keys."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(small_dir, data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory) -> str:
    """Directory in which every table is empty except for the detection models."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        append_rows(
            data_dir,
            name,
            read_rows(small_dir, name) if name.startswith("detector") else [],
        )
    return str(data_dir)


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so that groups span partitions as they do at scale."""
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield
