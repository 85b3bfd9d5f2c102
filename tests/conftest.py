from __future__ import annotations

import os
from pathlib import Path

import pytest

from siltflow.runtime.files import Location
from siltflow.runtime.session import build_session
from siltflow.sources.landing import LandingZone
from siltflow.storage.warehouse import Warehouse
from tests.archives import generate_edge_case_tables, write_archive
from tests.support import LARGE_TABLE_SETTINGS, NON_UTC_SETTINGS, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    # Retry failed tasks once to mimic task retries on a cluster.
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_archive(tmp_path_factory) -> str:
    return write_archive(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture
def away_from_utc(spark):
    with session_settings(spark, NON_UTC_SETTINGS):
        yield


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, str(tmp_path / "landing"))
