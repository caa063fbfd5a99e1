"""Shared fixtures: one local Spark session, the test tables, and DuckDB views over them.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark import SparkConf
from pyspark.sql import SparkSession

TABLES = ["sellers", "seller_orders", "order_revisions", "order_returns", "product_listings"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    # The cluster's shared folder when the settings name one; a private one otherwise.
    shared = SparkConf().get("spark.checkpoint.dir") or tempfile.mkdtemp(prefix="sellerpulse-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.checkpoint.dir", shared)
        .appName("sellerpulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch(spark) -> str:
    """A folder no other test or run uses, under the session's work folder."""
    from sellerpulse.session import fresh_dir

    return fresh_dir(spark, "tests")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


def duck(base: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the seller tables of ``base`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t + '.parquet')}')")
    return con
