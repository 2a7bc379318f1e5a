"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))
sys.path.insert(0, str(Path(__file__).resolve().parent))

DATA_DIR = Path(os.environ["TEST_DATA_DIR"])
TABLES = ["customers", "products", "order_lines", "customer_feed", "product_feed", "order_feed"]


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and \
            not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cartwheel-ckpt-", dir="/tmp"))
    yield session


def data_dir(name: str) -> str:
    return str(DATA_DIR / name)


def duck_over(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def as_multiset(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="cartwheel-test-", dir="/tmp")
