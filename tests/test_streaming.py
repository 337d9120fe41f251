"""Streaming jobs over several arriving files, including a stop and restart from the checkpoint."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from starweave.sinks.warehouse import Warehouse
from starweave.streaming.feeds import (
    sales_line_stream_upsert,
    signin_stream_daily_counts,
    signin_stream_dedupe,
    signin_stream_running_totals,
    table_stream,
    usage_held_back_total,
    usage_stream_activity_daily,
)

SIGN_IN = "sign_in_id bigint, person_id bigint, unit_id bigint, at timestamp_ntz, loaded_at timestamp_ntz"


def _drop(spark, folder, rows, schema, part):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/sign_in.parquet/part={part}")


def test_dedupe_and_running_totals_survive_restart(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = dt.datetime
    first = [(1, 7, 1, t(2024, 1, 1, 9), t(2024, 1, 1, 10)), (2, 7, 1, t(2024, 1, 3, 9), t(2024, 1, 3, 10)), (3, None, 1, t(2024, 1, 3), t(2024, 1, 3))]
    # A late copy of sign-in 1 and an older sign-in that must not move last_active back.
    second = [(1, 7, 1, t(2024, 1, 1, 9), t(2024, 1, 1, 10)), (4, 7, 1, t(2023, 12, 30, 9), t(2024, 1, 5)), (5, 8, 2, t(2024, 1, 4), t(2024, 1, 5))]
    _drop(spark, folder, first, SIGN_IN, 1)
    wh = Warehouse.fresh(spark, "stream_test")
    def stream():
        return table_stream(spark, folder, "sign_in", max_files_per_trigger=1).drop("part")

    assert signin_stream_dedupe(wh, stream()).count() == 3
    totals = {r.person_id: tuple(r)[1:] for r in signin_stream_running_totals(wh, stream()).collect()}
    assert totals == {7: (2, dt.date(2024, 1, 1), dt.date(2024, 1, 3))}
    _drop(spark, folder, second, SIGN_IN, 2)
    assert sorted(r.sign_in_id for r in signin_stream_dedupe(wh, stream()).collect()) == [1, 2, 3, 4, 5]
    totals = {r.person_id: tuple(r)[1:] for r in signin_stream_running_totals(wh, stream()).collect()}
    assert totals == {7: (3, dt.date(2023, 12, 30), dt.date(2024, 1, 3)), 8: (1, dt.date(2024, 1, 4), dt.date(2024, 1, 4))}


def test_daily_counts_add_up_over_batches_and_units(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = dt.datetime
    # Made-up people: 7 and 9 are one contact, 8 has none; units 1 and 2 belong to one site, 3 to a closed one.
    contacts = spark.createDataFrame([(7, "c1 ", "A"), (9, "C1", "A"), (8, "c2", None)], "person_id bigint, contact_key string, status string")
    sites = spark.createDataFrame([(1, "l1", True), (2, "L1 ", True), (3, "l3", False)], "unit_id bigint, location string, is_current boolean")
    day = t(2024, 1, 1, 9)
    first = [(1, 7, 1, day, day), (2, 7, 2, day, day), (3, 8, 1, day, day), (4, 7, 3, day, day), (5, None, 1, day, day), (6, 7, None, day, day)]
    # A repeated sign-in, a late one of the same contact on the first day, and one of another day.
    second = [(1, 7, 1, day, t(2024, 1, 9)), (7, 9, 1, day, t(2024, 1, 9)), (8, 7, 1, t(2024, 1, 9, 8), t(2024, 1, 9))]
    wh = Warehouse.fresh(spark, "daily_counts_test")

    def run():
        stream = table_stream(spark, folder, "sign_in", max_files_per_trigger=1).drop("part")
        return {(r.location, r.contact_key, r.day): r.logins for r in signin_stream_daily_counts(wh, stream, contacts, sites).collect()}

    _drop(spark, folder, first, SIGN_IN, 1)
    assert run() == {("L1", "C1", dt.date(2024, 1, 1)): 2}
    _drop(spark, folder, second, SIGN_IN, 2)
    assert run() == {("L1", "C1", dt.date(2024, 1, 1)): 3, ("L1", "C1", dt.date(2024, 1, 9)): 1}


def test_stream_upsert_is_order_independent(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = "line_id bigint, loaded_at timestamp_ntz, amount int"
    t = dt.datetime
    # The newer version arrives before the older one.
    spark.createDataFrame([(1, t(2024, 2, 1), 20), (2, t(2024, 1, 1), 5)], schema).write.parquet(f"{folder}/sales_line.parquet/p=1")
    spark.createDataFrame([(1, t(2024, 1, 1), 10)], schema).write.parquet(f"{folder}/sales_line.parquet/p=2")
    wh = Warehouse.fresh(spark, "stream_upsert_test")
    out = sales_line_stream_upsert(wh, table_stream(spark, folder, "sales_line", max_files_per_trigger=1).drop("p"))
    assert {r.line_id: r.amount for r in out.collect()} == {1: 20, 2: 5}


def test_usage_stream_counts_null_sites_aside(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = "usage_id bigint, location string, used_at timestamp_ntz, activity string, user_ref string"
    t = dt.datetime(2024, 1, 1, 8)
    rows = [(1, "l1 ", t, "Login", "u"), (1, "l1 ", t, "Login", "u"), (2, "L1", t, "login", "u"), (3, None, t, "Login", "u"), (4, "L2", t, "Export", "u")]
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/usage_event.parquet/p=1")
    wh = Warehouse.fresh(spark, "usage_test")
    out = usage_stream_activity_daily(wh, table_stream(spark, folder, "usage_event").drop("p"))
    assert sorted(tuple(r) for r in out.collect()) == [("L1", t.date(), 1, 0), ("L2", t.date(), 0, 0)]
    assert usage_held_back_total(wh) == 1
    assert out.filter(F.col("location").isNull()).count() == 0


def test_windowed_counts_wait_for_the_watermark_and_drop_late_rows(spark):
    from starweave.streaming.feeds import signin_stream_windowed_watermark

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = dt.datetime
    sites = spark.createDataFrame([(1, "l1 "), (2, "L1")], "unit_id bigint, location string")
    # Made-up sign-ins: two in the 09:00 hour (one repeated), two days later on, then a row for 09:00
    # that arrives after the watermark has passed it. With chained stateful steps Spark drops rows by the
    # previous batch's watermark, so the late row comes two batches after the one that moved it.
    _drop(spark, folder, [(1, 7, 1, t(2024, 1, 1, 9, 5), t(2024, 1, 1, 9, 6)), (1, 7, 1, t(2024, 1, 1, 9, 5), t(2024, 1, 1, 9, 7)), (2, 8, 2, t(2024, 1, 1, 9, 30), t(2024, 1, 1, 9, 31))], SIGN_IN, 1)
    _drop(spark, folder, [(3, 7, 1, t(2024, 1, 4, 12, 0), t(2024, 1, 4, 12, 1))], SIGN_IN, 2)
    _drop(spark, folder, [(5, 7, 1, t(2024, 1, 5, 12, 0), t(2024, 1, 5, 12, 1))], SIGN_IN, 3)
    _drop(spark, folder, [(4, 9, 1, t(2024, 1, 1, 9, 45), t(2024, 1, 5, 13, 0))], SIGN_IN, 4)
    wh = Warehouse.fresh(spark, "watermark_test")
    stream = table_stream(spark, folder, "sign_in", max_files_per_trigger=1).drop("part")
    got = [(r.location, r.window_start, r.sign_ins) for r in signin_stream_windowed_watermark(wh, stream, sites).collect()]
    assert got == [("L1", t(2024, 1, 1, 9, 0), 2)]


def test_bounded_dedupe_drops_copies_within_the_bound(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = dt.datetime
    # Made-up sign-ins: id 1 repeats within a day; id 2 only once.
    _drop(spark, folder, [(1, 7, 1, t(2024, 1, 1, 9), t(2024, 1, 1, 9)), (2, 8, 1, t(2024, 1, 1, 10), t(2024, 1, 1, 10))], SIGN_IN, 1)
    _drop(spark, folder, [(1, 7, 1, t(2024, 1, 1, 9), t(2024, 1, 1, 20))], SIGN_IN, 2)
    wh = Warehouse.fresh(spark, "bounded_dedupe")
    stream = table_stream(spark, folder, "sign_in", max_files_per_trigger=1).drop("part")
    out = signin_stream_dedupe(wh, stream, max_lateness="7 days")
    assert sorted(r.sign_in_id for r in out.collect()) == [1, 2]
    assert out.columns == ["sign_in_id", "person_id", "unit_id", "at", "loaded_at"]
