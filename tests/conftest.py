"""Shared fixtures. TEST_DATA_DIR points to the directory containing sf0.001, sf0.01 and sf0.1."""

import os
import uuid
from pathlib import Path

import pytest

from innstar.session import build_session
from innstar.sources.feeds import FeedFolder
from tests.awkward_hotel import ALL_TABLES, write_edge_case_feeds
from tests.support import (
    LARGE_INPUT_CONFIG,
    NO_COALESCE_CONFIG,
    write_feed_file,
    settings,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with DST. Results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.extraJavaOptions": "-Duser.timezone=UTC",
            "spark.driver.memory": "6g",
            "spark.log.level": "ERROR",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_feeds(folder)
    return str(folder)


@pytest.fixture
def feeds(spark, tmp_path) -> FeedFolder:
    """Create a per-test feed folder in which every table exists and is empty."""
    for table in ALL_TABLES:
        write_feed_file(tmp_path / "feeds", table)
    return FeedFolder(spark, str(tmp_path / "feeds"))


@pytest.fixture
def root(tmp_path) -> str:
    """Return a per-test root directory for stored tables."""
    return str(tmp_path / "store")


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_INPUT_CONFIG):
        yield


@pytest.fixture
def without_coalescing(spark):
    with settings(spark, NO_COALESCE_CONFIG):
        yield


@pytest.fixture(params=["small", "large"])
def at_either_size(request, spark):
    """Run the test twice: with the default config, and forcing the large-table code paths."""
    with settings(spark, LARGE_INPUT_CONFIG if request.param == "large" else {}):
        yield
