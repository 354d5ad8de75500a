"""Shared fixtures: one local Spark session, the test-data folder, and small hand-built tables."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from quotecraft.schemas import ALL_SCHEMAS


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="quotecraft-tests-")
    session = (SparkSession.builder.master("local[*]").appName("quotecraft-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def dec(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def write_tables(spark: SparkSession, folder: str, **tables: list[tuple]) -> str:
    """Write every input table (empty unless given) as ``<folder>/<table>.parquet``."""
    for name, schema in ALL_SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")
    return folder


def item(part, rev="01", facility="default", std=10, purchased="N", description="made up"):
    """An item-master row with made-up values."""
    return (part, rev, facility, description, dec(std), dec(std), dec(1), dec(0), dec(0),
            dec(1), dec(1), dec(1), purchased)


def job(number, part, rev="01", released="2025-01-01", qty=1, status="CLOSED", due=None):
    return (number, part, rev, ts(due) if due else ts(released), dec(qty), "000001", status,
            ts(released) if released else None)


def cost(number, total, other=0):
    """A job-cost row whose six parts add up to ``total`` (labor carries the rest)."""
    if total is None:
        return (number, None, dec(0), dec(0), dec(0), dec(0), dec(other))
    labor = Decimal(str(total)) - Decimal(str(other or 0))
    return (number, labor, dec(0), dec(0), dec(0), dec(0), dec(other))


def rfq(row, part, rev=None, qty="1", quote="Q1"):
    return (row, quote, part, rev, qty)


def header(so, date="2025-06-01", customer="000001", name="Made Up Co"):
    return (so, customer, name, ts(date) if date else None)


def line(so, ln, part, qty=1, rev="01", price=1, status="CLOSED"):
    return (so, ln, part, rev, status, dec(qty), dec(price))


def release(so, ln, number, net):
    return (so, ln, number, dec(net))


def edge(parent, component, qty=1, prev="01", crev="01"):
    return (parent, prev, component, crev, dec(qty))
