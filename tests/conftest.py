"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from courtline.session import build_session
from tests.leagues import generate_messy_league, write_league
from tests.support import LARGE_DATA_SETTINGS, override_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables in {name}.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic four-team league dataset."""
    return _sample_path("sf0.001")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    """Return the path to a realistic forty-team league dataset."""
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_league(
        tmp_path_factory.mktemp("messy"), **generate_messy_league(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_league(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["sample_dir", "messy_dir"])
def league_dir(request) -> str:
    """Parametrize a test over the realistic and messy league datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark):
    with override_settings(spark, LARGE_DATA_SETTINGS):
        yield
