"""Shared fixtures for the Spark session and sample data."""

import os
from pathlib import Path

import pytest

from changestream import schemas
from changestream.operators import skew
from changestream.session import build_session, changed_settings
from changestream.streaming.tuning import SINGLE_MACHINE_SETTINGS
from tests.builders import add_file, make_df
from tests.odd_tables import LABELS, write_edge_case_tables
from tests.stream_job import StreamJob


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A Spark session that deliberately uses a non-UTC time zone, since results must be time zone independent."""
    session = build_session(
        "changestream-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            **SINGLE_MACHINE_SETTINGS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """The root folder containing the sample tables for each scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_tables(sample_data) -> Path:
    """A realistic data folder of 20,000 events."""
    return sample_data / "sf0.01"


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory) -> Path:
    """A data folder of edge-case rows."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory) -> Path:
    """A data folder in which every table is empty."""
    folder = tmp_path_factory.mktemp("empty")
    for name, schema in schemas.TABLES.items():
        add_file(folder / f"{name}.parquet", schema, [])
    return folder


@pytest.fixture(params=["sample_tables", "odd_tables"])
def data_dir(request) -> Path:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def labels(spark):
    """A lookup table that maps namespace 0 to ``Main`` and 1 to ``Talk``."""
    return make_df(spark, schemas.LABEL, LABELS)


@pytest.fixture
def tiny_parts(monkeypatch):
    """Lower the hot-key threshold so that small inputs exercise the skew-handling code paths."""
    monkeypatch.setattr(skew, "SMALLEST_PART", 20)


@pytest.fixture
def shuffled_joins(spark, tiny_parts):
    """Disable automatic broadcast joins and partition coalescing to simulate joins between large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with changed_settings(spark, settings):
        yield


@pytest.fixture
def job(spark, tmp_path) -> StreamJob:
    """A streaming job harness with fresh temporary folders."""
    return StreamJob(spark, tmp_path)
