from __future__ import annotations

import os
import shutil
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tagloom.runtime import build_session
from tagloom.sources.tables import SCHEMAS, get_table_path
from tests import awkward
from tests.helpers import write_rows

MODEL_TABLES = ("wordpieces", "checkpoint_weights", "dense_head")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session with four cores and one retry per task, to mimic task retries on a cluster."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def set_conf(spark):
    """Override session settings for the duration of one test."""
    original_conf = {}

    def override_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in awkward.tables().items():
        write_rows(Path(get_table_path(data_dir, name)), name, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, awkward_dir) -> str:
    """Create a directory with populated model tables and empty data tables."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        if name in MODEL_TABLES:
            shutil.copy(get_table_path(awkward_dir, name), data_dir)
        else:
            write_rows(Path(get_table_path(data_dir, name)), name, [])
    return str(data_dir)
