"""Shared test fixtures, including the Spark session and extract stores."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from rentmart.sinks.warehouse import FolderWarehouse
from tests.support.awkward import write_edge_case_store
from tests.support.sessions import CLUSTER_LIKE_CONF, settings, start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return start_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture
def as_on_a_cluster(spark) -> Iterator[None]:
    with settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture(scope="session")
def data_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_store(data_folder) -> str:
    return f"{data_folder}/sf0.01"


@pytest.fixture(scope="session")
def large_sample_store(data_folder) -> str:
    """Return the path of a sample store large enough for meaningful model accuracy checks."""
    return f"{data_folder}/sf0.1"


@pytest.fixture(scope="session")
def awkward_store(tmp_path_factory) -> str:
    return write_edge_case_store(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def warehouse(spark, tmp_path) -> FolderWarehouse:
    return FolderWarehouse(spark, str(tmp_path / "warehouse"))
