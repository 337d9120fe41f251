"""Readers: delimited files with leading spaces and empty fields; JDBC argument checks."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from starweave.sources import csv_scan, jdbc_subquery_scan, write_csv
from starweave.sources.tables import Sources
from starweave_testing import source_dir

SCHEMA = "sign_in_id bigint, person_id bigint, at timestamp_ntz"


def test_csv_round_trip_with_leading_spaces_and_nulls(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up rows: a NULL person and an odd timestamp precision.
    rows = [(" 1", " 7", " 2024-01-01 09:05:00.000001"), (" 2", None, " 2024-01-02 10:00:00.500000")]
    write_csv(spark.createDataFrame(rows, "sign_in_id string, person_id string, at string").repartition(2), f"{folder}/s", keep_leading_spaces=True)
    got = sorted(tuple(r) for r in csv_scan(spark, f"{folder}/s", schema=spark.createDataFrame([], SCHEMA).schema).collect())
    assert got == [(1, 7, dt.datetime(2024, 1, 1, 9, 5, 0, 1)), (2, None, dt.datetime(2024, 1, 2, 10, 0, 0, 500000))]


def test_partitioned_jdbc_read_needs_all_bounds(spark):
    with pytest.raises(ValueError, match="lower_bound"):
        jdbc_subquery_scan(spark, "jdbc:none://unused", "SELECT 1", partition_column="id", num_partitions=4)


def test_sources_read_lazily_by_name(spark):
    src = Sources(spark, source_dir("sf0.01"))
    assert src.site_master is src.table("site_master")
    assert "location" in src.site_master.columns
