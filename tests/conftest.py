"""Shared Spark session and data directory fixtures."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from marketloom import schemas
from marketloom.operators.keys import BROADCAST_LIMIT_KEY
from marketloom.session import build_session
from tests.odd_rows import make_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the smallest sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def data_dir(sample_dir, tmp_path_factory) -> str:
    """Write the sample tables with edge-case rows added and return their directory."""
    tables = make_edge_case_tables()
    for name in schemas.INPUTS:
        sample = pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        tables.setdefault(name, []).extend(tuple(row.values()) for row in sample)
    return write_tables(tmp_path_factory.mktemp("tables"), **tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a directory in which every input table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def no_broadcasts(spark):
    """Treat every lookup as too large to broadcast."""
    spark.conf.set(BROADCAST_LIMIT_KEY, "-1")
    yield
    spark.conf.unset(BROADCAST_LIMIT_KEY)
