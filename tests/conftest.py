"""Shared fixtures for the local Spark session and the input data directories."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from quayside.sources.store import Warehouse
from tests.odd_tables import write_empty_tables, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "odd"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse.at(spark, str(tmp_path / "ware house"))
