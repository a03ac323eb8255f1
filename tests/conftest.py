"""Shared SparkSession and dataset fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_data import copy_with_empty_fact_tables, write_edge_case_tables
from tripyard.ingest import insert_only
from tripyard.operators import balance, frames, joins
from tripyard.session import local_settings, start_session
from tripyard.tips import moments
from tripyard.warehouse.layer import Layer


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session in a time zone with DST. Wall-clock timestamps must not depend on the zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    jvm_options = f"-Duser.timezone=Europe/Berlin -Dderby.system.home={base_dir}"
    session = start_session(
        {
            **local_settings(os.cpu_count() or 2),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": jvm_options,
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to a dataset with a few thousand trips."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path to a dataset with enough trips to test statistical bounds."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the path to a dataset with ten times as many rows as the medium one."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a dataset with nulls, NaNs, ties, duplicates, boundary times and malformed lines."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory, awkward_dir: str) -> str:
    """Create a dataset with empty trip, CSV line and request tables."""
    folder = tmp_path_factory.mktemp("empty")
    copy_with_empty_fact_tables(Path(awkward_dir), folder)
    return str(folder)


@pytest.fixture(params=["small", "awkward", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the small, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def layer(spark: SparkSession) -> Layer:
    """Return a new, empty warehouse layer."""
    return Layer.private(spark, "test")


@pytest.fixture(params=["small", "large"])
def table_size(request: pytest.FixtureRequest, monkeypatch: pytest.MonkeyPatch) -> str:
    """Run a test with default thresholds, then force the code paths for large, skewed tables."""
    if request.param == "large":
        monkeypatch.setattr(frames, "SMALL_TABLE_BYTES", -1)
        monkeypatch.setattr(balance, "MIN_TASK_ROWS", 1)
        monkeypatch.setattr(balance, "MAX_TASK_ROWS", 5000)
        monkeypatch.setattr(insert_only, "MAX_STRAY_ROWS", 4)
        monkeypatch.setattr(insert_only, "FEW_STORED_BYTES", -1)
        monkeypatch.setattr(joins, "HOT_KEY_ROWS", 2)
        monkeypatch.setattr(joins, "HOT_KEY_SAMPLE", 1.0)
        monkeypatch.setattr(moments, "COLLECTED_PAIRS", 0)
    return request.param
