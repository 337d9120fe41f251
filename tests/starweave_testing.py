"""Test support: one local Spark session, DuckDB over the same extracts, row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import sys
import tempfile
from collections import Counter
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

EXTRACTS = (
    "site_master", "facility", "person_contact", "member_contact", "master_person", "product_catalog",
    "contract_category", "category_product", "sales_line", "sign_in", "purchase_line", "usage_event", "holiday_calendar",
)


def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("starweave-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={scratch}/derby")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def source_dir(name: str) -> str:
    return f"{data_dir()}/{name}"


_DUCK: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(name: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with each extract of ``name`` (sf0.01, odd, ...) registered as a view under its own name."""
    if name not in _DUCK:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for t in EXTRACTS:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir(name)}/{t}.parquet')")
        _DUCK[name] = con
    return _DUCK[name]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f")
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql: str, columns: list[str]) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rel.fetchall())


def assert_same_rows(df, con, sql: str) -> None:
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql, df.columns)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"row multisets differ: {sum(got.values())} rows vs {sum(want.values())}; "
            f"only in Spark: {extra}; only in SQL: {missing}"
        )
