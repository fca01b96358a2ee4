"""Shared pytest fixtures."""

from __future__ import annotations

import pytest

from smeltery.operators.skew import MIN_BYTES_SETTING, MIN_COPIES_SETTING
from smeltery.session import local_session
from smeltery.sources.scratch import SHARED_FOLDER_SETTING
from smeltery.warehouse import Warehouse
from tests import awkward_feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        # Retry failed tasks, as on a cluster.
        "spark.master": "local[8, 2]",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "4",
        # Test tables are too small to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:+IgnoreUnrecognizedVMOptions -XX:TieredStopAtLevel=1 -XX:+UseParallelGC "
            "-XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"
        ),
    }
    session = local_session(8, overrides=settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def as_if_large(spark):
    """A session that plans small tables like large ones: salted, shuffled and never broadcast.

    It also uses non-default values for settings that must not affect results.
    """
    session = spark.newSession()
    for name, value in {
        MIN_BYTES_SETTING: "0",
        MIN_COPIES_SETTING: "2",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }.items():
        session.conf.set(name, value)
    return session


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """A source folder of small tables in which nearly every row is an edge case."""
    return awkward_feeds.write(
        tmp_path_factory.mktemp("awkward"), awkward_feeds.tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """A source folder of empty tables."""
    tables = {
        name: table.slice(0, 0) for name, table in awkward_feeds.tables(seed=1).items()
    }
    return awkward_feeds.write(tmp_path_factory.mktemp("empty"), tables)
