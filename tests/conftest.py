"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import logging
import os
from pathlib import Path

import pytest

from tapeline.session import build_session
from tests.awkward import write_edge_case_tables, write_empty_tables

# The tests run thousands of tiny jobs, too short to benefit from the optimising JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tapeline tests",
        master="local[*]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_values = {}

    def set_conf(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_values.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_huge(configure):
    """Force the large-table code paths on small tables: many slices and no broadcast joins."""
    configure(
        {
            "spark.tapeline.minSliceRows": 3,
            "spark.tapeline.broadcastBytes": 0,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )


@pytest.fixture
def reports(caplog):
    """Return a function that lists the metrics logged so far for a given job name."""
    caplog.set_level(logging.INFO, logger="tapeline")
    return lambda job: [
        r.figures for r in caplog.records if getattr(r, "job", None) == job
    ]


@pytest.fixture(scope="session")
def market_dir() -> str:
    """Return the directory containing several days of realistic trading data."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write small edge-case tables and return their directory."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write empty tables and return their directory."""
    return write_empty_tables(tmp_path_factory.mktemp("empty"))
