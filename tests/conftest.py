"""Shared fixtures: one local Spark session, the data folders and a DuckDB view set."""

from __future__ import annotations

import datetime
import math
import os
import sys
import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import Row, SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

FEED_TABLES = [
    "site_registry",
    "inverter_readings",
    "meter_readings",
    "hot_water_readings",
    "energy_readings",
    "search_pages",
    "export_lines",
]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    checkpoints = tempfile.mkdtemp(prefix="homegrid-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("homegrid-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(checkpoints)
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in FEED_TABLES:
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    return con


def normal(value: object) -> object:
    """A comparable form: floats rounded (and -0.0 folded into 0.0), rows and maps as tuples."""
    if isinstance(value, Row):
        return tuple(normal(v) for v in value)
    if isinstance(value, dict):
        return tuple(normal(v) for v in value.values())
    if isinstance(value, float):
        return "nan" if math.isnan(value) else repr(round(value, 9) + 0.0)
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return str(value) if value is not None else None


def as_multiset(rows) -> list:
    return sorted((tuple(normal(v) for v in r) for r in rows), key=repr)


def same_rows(actual, expected) -> bool:
    return as_multiset(actual) == as_multiset(expected)
