from __future__ import annotations

import os
from collections.abc import Callable
from functools import cache
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from logloom.session import get_session
from tests.support.awkward import write_warehouse_with_edge_cases
from tests.support.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    # Use a time zone far from UTC to expose results that depend on the session time zone.
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data(sample_root, tmp_path_factory) -> Warehouse:
    """Return the smallest sample plus synthetic edge cases, or the sample selected by TEST_SAMPLE."""
    return _build_warehouse(sample_root, tmp_path_factory.getbasetemp() / "warehouse")


@pytest.fixture(scope="session")
def result(spark, data):
    """Return a function that runs a query on the test data and caches the result across tests."""
    return lambda query: _run_query(spark, query, data.path)


@cache
def _build_warehouse(sample_root: Path, folder: Path) -> Warehouse:
    if sample := os.environ.get("TEST_SAMPLE"):
        return Warehouse(sample_root / sample)
    folder.mkdir()
    write_warehouse_with_edge_cases(sample_root / "sf0.001", folder)
    return Warehouse(folder)


@cache
def _run_query(spark: SparkSession, query: Callable, data_dir: str) -> DataFrame:
    df = query(spark, data_dir)
    return spark.createDataFrame(df.toArrow(), df.schema)
