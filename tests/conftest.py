"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tablepulse.session import build_local_session
from tablepulse.sources.files import Location
from tablepulse.sources.scratch import new_scratch_folder
from tests.messy_inputs import generate_messy_tables
from tests.support import write_inputs


def _sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    warehouse = str(tmp_path_factory.mktemp("warehouse"))
    session = build_local_session(conf={"spark.sql.warehouse.dir": warehouse})
    session.sparkContext.setLogLevel("ERROR")
    # Use a zone with daylight saving time to expose jobs that depend on the session time zone.
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _sample_dir("sf0.1")


@pytest.fixture(scope="session")
def messy_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(tmp_path_factory.mktemp("messy"), **generate_messy_tables())


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Location:
    """Return an empty output location."""
    return Location(spark, str(tmp_path / "stored"))


@pytest.fixture
def scratch_tables(spark: SparkSession) -> Callable[[], set[Path]]:
    """Return a function that lists the remaining scratch tables written by the test."""
    root = Path(new_scratch_folder(spark).hadoop()[1].toUri().getPath()).parent
    preexisting_paths = set(root.glob("*"))
    return (
        lambda: {part.parent for part in root.glob("*/*.parquet")} - preexisting_paths
    )
