"""Shared fixtures for the test suite."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from signalbox import build_session
from signalbox.limits import MAX_GROUP_ROWS, MAX_PLACE_ROWS
from tests.support.awkward import generate_edge_case_tables
from tests.support.feeds import write_raw


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            # Fail any test that plans an implicit Cartesian product.
            "spark.sql.crossJoin.enabled": "false",
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            # On a few hundred rows, whole-stage codegen takes longer than running the query.
            "spark.sql.codegen.wholeStage": "false",
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    """The smallest sample feed."""
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample(data_dir) -> str:
    """A sample feed large enough to evaluate estimates and models."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """A small feed consisting mostly of edge cases."""
    return write_raw(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(params=["awkward", "larger_sample"])
def folder(request) -> str:
    """Parametrize a test over the edge-case feed and a realistic feed."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def settings(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def everything_is_large(settings):
    """Force small inputs to use the plans for skewed keys and tables too large to broadcast."""
    settings(
        {
            MAX_GROUP_ROWS: 2,
            MAX_PLACE_ROWS: 20,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
