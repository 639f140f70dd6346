"""Shared fixtures: one local Spark session, the test-data folders, DuckDB."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("blotter-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables beside the scale folders")
    return path


@pytest.fixture()
def whole_plan(spark, monkeypatch):
    """The physical plan of a result as text, with the steps before its checkpoints."""
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", lambda self: self)
    return lambda df: df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def fresh_dir() -> str:
    """A new, empty scratch folder for one test."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def golden_dir(spark) -> str:
    from tests.golden import write_tables
    return write_tables(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


TABLES = ["incidents", "incident_feed", "joined_lines", "count_lines", "offence_codes", "districts"]


def duck_for(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck001(sf001):
    return duck_for(sf001)


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return duck_for(odd_dir)


def as_bag(rows) -> list[tuple]:
    """Rows as sortable tuples, NULL-safe, for multiset comparison."""
    def key(t):
        return tuple((v is None, str(v)) for v in t)
    return sorted((tuple(r) for r in rows), key=key)
