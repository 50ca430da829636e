"""Shared fixtures: one local Spark session, the sample-table folder, and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("ledgerlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlake-ckpt-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 sample tables."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch() -> str:
    return tempfile.mkdtemp(prefix="ledgerlake-test-", dir="/tmp")


def normalize(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("num", format(v.normalize(), "f") if v == v.to_integral() or True else str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("float", "nan")
        return ("float", round(v, 9))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("num", str(v))
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(normalize(x) for x in r) for r in df.collect())


def rows_of_duckdb(con, sql: str) -> Counter:
    return Counter(tuple(normalize(x) for x in r) for r in con.execute(sql).fetchall())


def assert_same_rows(actual: Counter, expected: Counter, label: str = "") -> None:
    if actual != expected:
        missing = expected - actual
        extra = actual - expected
        pytest.fail(
            f"{label}: {sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected rows\n"
            f"missing e.g. {list(missing)[:3]}\nextra e.g. {list(extra)[:3]}"
        )
