"""Load semantics of the warehouse: full refresh, upsert, gate, audit, batches and resume."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starweave.operators.quality import KeyGateError
from starweave.plans.activity import apply_signin_day, fold_signin_batch
from starweave.plans.calendar import build_dim_calendar
from starweave.plans.feeds import upsert_batches
from starweave.session import shared_dir
from starweave.sinks.load_log import AUDIT_TABLE, LoadLog
from starweave.sinks.warehouse import TableSpec, Warehouse, merge_upsert, run_load
from starweave_testing import source_dir

SPEC = TableSpec("t", ("id",))


def _wh(spark):
    return Warehouse.fresh(spark, "test")


def test_full_refresh_keeps_old_only_columns_and_empties_on_empty_source(spark):
    wh = _wh(spark)
    wh.write_version("t", spark.createDataFrame([(1, "a", "keep")], "id int, v string, old string"), keys=("id",))
    run_load(wh, SPEC, spark.createDataFrame([(2, "b")], "id int, v string"))
    got = wh.read("t").collect()
    assert [tuple(r) for r in got] == [(2, "b", None)]
    run_load(wh, SPEC, spark.createDataFrame([], "id int, v string"))
    assert wh.read("t").count() == 0


def test_failed_gate_leaves_table_and_audits_failure(spark):
    wh = _wh(spark)
    run_load(wh, SPEC, spark.createDataFrame([(1, "a")], "id int, v string"))
    before = wh.location("t")
    with pytest.raises(KeyGateError):
        run_load(wh, SPEC, spark.createDataFrame([(1, "a"), (1, "b")], "id int, v string"))
    assert wh.location("t") == before
    assert [tuple(r) for r in wh.read("t").collect()] == [(1, "a")]
    versions = os.listdir(wh.root.replace("file:", "") + "/t")
    assert len(versions) == 1
    audit = wh.read(AUDIT_TABLE).orderBy("trigger_time").collect()
    assert [r.status for r in audit] == ["Success", "Failure"]
    assert audit[1].records_written == 0 and "more than once" in audit[1].exc_msg and audit[0].exc_msg is None


def test_upsert_rules(spark):
    target = spark.createDataFrame([(1, "a", "t1"), (2, "b", "t2")], "id int, v string, t_only string")
    source = spark.createDataFrame([(1, None, "s1"), (3, "c", "s3")], "id int, v string, s_only string")
    rows = {r.id: r for r in merge_upsert(target, source, ["id"]).collect()}
    assert rows[1].v is None and rows[1].t_only == "t1" and rows[1].s_only == "s1"
    assert rows[2].v == "b" and rows[2].s_only is None
    assert rows[3].t_only is None and rows[3].v == "c"


def test_upsert_bootstrap_and_idempotence(spark):
    wh = _wh(spark)
    src = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    r = run_load(wh, SPEC, src, mode="upsert")
    assert r.stats.inserted == 2
    run_load(wh, SPEC, src, mode="upsert")
    assert sorted(tuple(x) for x in wh.read("t").collect()) == [(1, "a"), (2, "b")]


def test_upsert_batches_resume_and_reapply(spark):
    wh = _wh(spark)
    def t(d, h):
        return dt.datetime(2024, 1, d, h)

    feed = spark.createDataFrame(
        [(1, t(1, 1), "v1"), (1, t(1, 2), "v1b"), (2, t(1, 3), "w1"), (1, t(2, 1), "v2"), (3, t(3, 1), "x1")],
        "id int, loaded_at timestamp_ntz, v string",
    )
    spec = TableSpec("feed", ("id",))
    m = upsert_batches(wh, spec, feed.filter(F.dayofmonth("loaded_at") <= 2), "loaded_at").orderBy("load_date").collect()
    assert [(r.batch_rows, r.inserted, r.updated, r.total_after) for r in m] == [(2, 2, 0, 2), (1, 0, 1, 2)]
    m2 = upsert_batches(wh, spec, feed, "loaded_at").collect()
    assert [(r.load_date.day, r.inserted, r.total_after) for r in m2] == [(3, 1, 3)]
    # Re-applying an old batch changes nothing.
    wh.upsert(spec, feed.filter(F.dayofmonth("loaded_at") == 1).filter("v = 'v1b'"), newer_than="loaded_at")
    assert {r.id: r.v for r in wh.read("feed").collect()} == {1: "v2", 2: "w1", 3: "x1"}


def test_upsert_batches_stop_at_null_key_batch(spark):
    wh = _wh(spark)
    feed = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1), "a"), (None, dt.datetime(2024, 1, 2), "b"), (3, dt.datetime(2024, 1, 3), "c")],
        "id int, loaded_at timestamp_ntz, v string",
    )
    with pytest.raises(KeyGateError):
        upsert_batches(wh, TableSpec("feed", ("id",)), feed, "loaded_at")
    assert [r.id for r in wh.read("feed").collect()] == [1]
    statuses = sorted(r.status for r in wh.read(AUDIT_TABLE).collect())
    assert statuses == ["Failure", "Success"]


def test_running_totals_fixture_cases(spark):
    # Made up for the test: person 31 stays away, 57 signs in three times, 88 is new, one sign-in has no person.
    d = dt.date
    state = spark.createDataFrame(
        [(31, 4, d(2023, 11, 5), d(2024, 2, 29)), (57, 26, d(2022, 3, 14), d(2024, 3, 8))],
        "person_id bigint, total bigint, created_date date, last_active date",
    )
    batch = spark.createDataFrame([(57,), (88,), (57,), (None,), (57,)], "person_id bigint")
    got = {r.person_id: tuple(r)[1:] for r in fold_signin_batch(state, batch, "2024-03-11").collect()}
    assert got == {
        31: (4, d(2023, 11, 5), d(2024, 2, 29)),
        57: (29, d(2022, 3, 14), d(2024, 3, 11)),
        88: (1, d(2024, 3, 11), d(2024, 3, 11)),
    }


def test_running_totals_fold_skipped_days(spark):
    wh = _wh(spark)
    days = [(1, 5, dt.datetime(2024, 5, 1, 9)), (2, 5, dt.datetime(2024, 5, 2, 9)), (3, 6, dt.datetime(2024, 5, 3, 9)), (4, 5, dt.datetime(2024, 5, 4, 9))]
    s = spark.createDataFrame(days, "sign_in_id bigint, person_id bigint, at timestamp_ntz")
    apply_signin_day(wh, s, "2024-05-01")
    got = {r.person_id: tuple(r)[1:] for r in apply_signin_day(wh, s, "2024-05-04").collect()}
    assert got == {5: (3, dt.date(2024, 5, 1), dt.date(2024, 5, 4)), 6: (1, dt.date(2024, 5, 3), dt.date(2024, 5, 3))}


def test_upsert_batches_apply_rows_that_arrive_later_on_an_applied_day(spark):
    wh, table = _wh(spark), TableSpec("feed", ("id",), part_by="id div 2")
    rows = [(1, dt.datetime(2024, 1, 1, 8), "a"), (2, dt.datetime(2024, 1, 2, 8), "b")]
    schema = "id int, loaded_at timestamp_ntz, v string"
    upsert_batches(wh, table, spark.createDataFrame(rows, schema), "loaded_at")
    rows += [(3, dt.datetime(2024, 1, 1, 9), "late"), (1, dt.datetime(2024, 1, 1, 10), "newer")]
    metrics = upsert_batches(wh, table, spark.createDataFrame(rows, schema), "loaded_at").collect()
    assert [(r.batch_rows, r.inserted, r.updated, r.total_after) for r in metrics] == [(2, 1, 1, 3)]
    assert sorted((r.id, r.v) for r in wh.read("feed").collect()) == [(1, "newer"), (2, "b"), (3, "late")]
    assert upsert_batches(wh, table, spark.createDataFrame(rows, schema), "loaded_at").count() == 0


PARTED = TableSpec("t", ("id",), part_by="id div 100")


def _files(wh, name="t"):
    return set(wh.read(name).inputFiles())


def test_an_upsert_replaces_only_the_parts_it_touches(spark):
    wh = _wh(spark)
    wh.upsert(PARTED, spark.range(1000).selectExpr("int(id) id", "'old' v"))
    before = _files(wh)
    stats = wh.upsert(PARTED, spark.createDataFrame([(205, "new"), (1234, "new")], "id int, v string"))
    assert (stats.inserted, stats.updated, stats.changed) == (1, 1, 1)
    gone = before - _files(wh)
    assert len(before) == 10 and gone and all("_part=2@" in f for f in gone)
    assert wh.read("t").count() == 1001 and {r.id for r in wh.read("t").filter("v = 'new'").collect()} == {205, 1234}


def test_parts_take_new_columns_wider_types_and_a_full_refresh(spark):
    wh = _wh(spark)
    wh.upsert(PARTED, spark.range(300).selectExpr("int(id) id", "int(id) v"))
    wh.upsert(PARTED, spark.createDataFrame([(7, 1, "x")], "id int, v int, extra string"))
    assert {(r.id, r.extra) for r in wh.read("t").filter("id in (7, 250)").collect()} == {(7, "x"), (250, None)}
    wh.upsert(PARTED, spark.createDataFrame([(7, 5_000_000_000, "y")], "id int, v bigint, extra string"))
    assert wh.read("t").count() == 300 and wh.read("t").agg(F.max("v")).first()[0] == 5_000_000_000
    wh.full_refresh(PARTED, spark.createDataFrame([(1, 2), (900, 3)], "id int, v bigint"))
    assert sorted(tuple(r) for r in wh.read("t").collect()) == [(1, 2, None), (900, 3, None)]
    wh.full_refresh(PARTED, spark.createDataFrame([], "id int, v bigint"))
    assert wh.read("t").count() == 0


def test_a_rejected_batch_leaves_the_parts_as_they_were(spark):
    wh = _wh(spark)
    run_load(wh, PARTED, spark.range(300).selectExpr("int(id) id", "'a' v"), mode="upsert")
    before = _files(wh)
    for bad in ([(1, "x"), (1, "y")], [(None, "x")]):
        assert run_load(wh, PARTED, spark.createDataFrame(bad, "id int, v string"), mode="upsert", raise_errors=False).status == "Failure"
        assert run_load(wh, PARTED, spark.createDataFrame(bad, "id int, v string"), raise_errors=False).status == "Failure"
    assert _files(wh) == before and wh.read("t").filter("v != 'a'").count() == 0
    stored = os.listdir(f"{wh.root}/t/{os.listdir(f'{wh.root}/t')[0]}".replace("file:", ""))
    assert len([f for f in stored if f.startswith("_part=")]) == 3


class Stopped(BaseException):
    """Stands for the end of the process at one of a load's steps."""


@pytest.mark.parametrize(
    "part_by, owner, step, after",
    [
        (None, LoadLog, "prepare", True), (None, Warehouse, "_register", True), (None, LoadLog, "enter", True),
        ("id div 2", LoadLog, "prepare", False), ("id div 2", LoadLog, "prepare", True), ("id div 2", Warehouse, "_show", True),
    ],
)
def test_a_stopped_load_is_made_up_for(spark, monkeypatch, part_by, owner, step, after):
    """Stop the second load before or after one of its steps: no row is lost and each batch has one log row."""
    t, schema = dt.datetime, "id int, loaded_at timestamp_ntz, v string"
    first = [(i, t(2024, 1, 1), "a") for i in range(6)]
    second = [*first, (1, t(2024, 1, 2), "b"), (9, t(2024, 1, 3), "b")]
    wh, table = _wh(spark), TableSpec("feed", ("id",), part_by=part_by)
    upsert_batches(wh, table, spark.createDataFrame(first, schema), "loaded_at")
    real = getattr(owner, step)

    def stopping(*args, **options):
        if after:
            real(*args, **options)
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(owner, step, stopping)
        upsert_batches(wh, table, spark.createDataFrame(second, schema), "loaded_at")
    again = Warehouse(spark, wh.root, wh.namespace)
    upsert_batches(again, table, spark.createDataFrame(second, schema), "loaded_at")
    assert {r.id: r.v for r in again.read("feed").collect()} == {**dict.fromkeys(range(6), "a"), 1: "b", 9: "b"}
    assert sorted(r.sub_module for r in again.audit().collect()) == [f"feeds:2024-01-0{d}" for d in (1, 2, 3)]


def test_a_column_may_change_its_type_and_a_stop_then_loses_nothing(spark, monkeypatch):
    wh = _wh(spark)
    run_load(wh, SPEC, spark.createDataFrame([(1, "a")], "id int, v string"))
    with monkeypatch.context() as patch:
        patch.setattr(type(spark.catalog), "createTable", lambda *a, **k: (_ for _ in ()).throw(Stopped()))
        with pytest.raises(Stopped):
            run_load(wh, SPEC, spark.createDataFrame([(2, 5)], "id int, v int"))
    run_load(wh, SPEC, spark.createDataFrame([(3, "c")], "id int, v string"), mode="upsert")
    assert sorted(tuple(r) for r in wh.read("t").collect()) == [(1, "a"), (3, "c")]
    run_load(wh, SPEC, spark.createDataFrame([(2, 5)], "id int, v int"))
    assert [tuple(r) for r in wh.read("t").collect()] == [(2, 5)] and wh.audit().count() == 3


def test_a_bounded_delay_reads_only_the_end_of_the_feed(spark):
    wh = _wh(spark)
    t, schema = dt.datetime, "id int, loaded_at timestamp_ntz, v string"
    rows = [(i, t(2024, 1, 1 + i // 50), "a") for i in range(300)]
    upsert_batches(wh, PARTED, spark.createDataFrame(rows, schema), "loaded_at")
    before = _files(wh)
    # Made up: one row within two days of the newest, and one older than the promise allows.
    rows += [(290, t(2024, 1, 5), "old"), (299, t(2024, 1, 7), "b"), (150, t(2024, 1, 3), "ignored"), (400, t(2024, 1, 5), "late")]
    done = upsert_batches(wh, PARTED, spark.createDataFrame(rows, schema), "loaded_at", max_delay="2 days").collect()
    assert [(r.load_date.day, r.inserted, r.updated) for r in done] == [(5, 1, 0), (7, 0, 1)]
    assert all("_part=2@" in f for f in before - _files(wh)) and wh.read("t").filter("v in ('b', 'late')").count() == 2


def test_sign_ins_count_once_in_any_order_of_delivery(spark):
    t, schema = dt.datetime, "sign_in_id bigint, person_id bigint, at timestamp_ntz, loaded_at timestamp_ntz"
    # Made up: person 5 signs in on 1, 2, 4 and 5 May, person 6 on 3 May; deliveries come late, early and twice.
    known = [(1, 5, t(2024, 5, 1, 9), t(2024, 5, 1, 10)), (2, 5, t(2024, 5, 2, 9), t(2024, 5, 6, 10)), (3, 6, t(2024, 5, 3, 9), t(2024, 5, 3, 10)),
             (4, 5, t(2024, 5, 4, 9), t(2024, 5, 4, 10)), (5, 5, t(2024, 5, 5, 9), t(2024, 5, 5, 10))]
    d = dt.date
    for order in ([0, 2, 3, 1, 4], [4, 3, 2, 1, 0], [1, 1, 0, 4, 3, 2]):
        for max_delay in (None, "10 days"):
            wh = _wh(spark)
            for i in range(1, len(order) + 1):
                feed = spark.createDataFrame([known[k] for k in order[:i]], schema)
                got = {r.person_id: tuple(r)[1:] for r in apply_signin_day(wh, feed, "2024-05-04", max_delay).collect()}
            assert got == {5: (3, d(2024, 5, 1), d(2024, 5, 4)), 6: (1, d(2024, 5, 3), d(2024, 5, 3))}
    apply_signin_day(wh, feed, "2024-05-05")
    assert {r.person_id: r.total for r in apply_signin_day(wh, feed, "2024-05-02").collect()} == {5: 2}
    assert {r.person_id: r.total for r in apply_signin_day(wh, feed, "2024-05-05").collect()} == {5: 4, 6: 1}


def test_running_totals_survive_a_stop_between_their_tables(spark, monkeypatch):
    wh = _wh(spark)
    rows = [(i, i % 3, dt.datetime(2024, 5, 1 + i // 4, 9)) for i in range(12)]
    feed = spark.createDataFrame(rows, "sign_in_id bigint, person_id bigint, at timestamp_ntz")
    apply_signin_day(wh, feed, "2024-05-01")
    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "write_version", lambda *a, **k: (_ for _ in ()).throw(Stopped()))
        with pytest.raises(Stopped):
            apply_signin_day(wh, feed, "2024-05-02")
    assert {r.person_id: r.total for r in apply_signin_day(wh, feed, "2024-05-03").collect()} == {0: 4, 1: 4, 2: 4}


def test_column_documentation_covers_every_table(spark):
    from starweave.plans.catalog import PUBLISHED
    from starweave.plans.star import column_documentation_job

    rows = column_documentation_job(spark, source_dir("sf0.001")).collect()
    assert {r[0] for r in rows} == set(PUBLISHED) and all(r[-1] for r in rows)


def test_running_totals_apply_a_day_once(spark):
    wh = _wh(spark)
    s = spark.createDataFrame(
        [(1, 7, dt.datetime(2026, 6, 1)), (2, 7, dt.datetime(2026, 6, 30)), (2, 7, dt.datetime(2026, 6, 30))],
        "sign_in_id bigint, person_id bigint, at timestamp_ntz",
    )
    first = apply_signin_day(wh, s, "2026-06-30").collect()
    again = apply_signin_day(wh, s, "2026-06-30").collect()
    assert [tuple(r) for r in first] == [tuple(r) for r in again] == [(7, 2, dt.date(2026, 6, 1), dt.date(2026, 6, 30))]


def test_calendar_weeks_and_business_days(spark):
    cal = {r.day: r for r in build_dim_calendar(spark, 2000, 2000).collect()}
    assert cal[dt.date(2000, 12, 31)].week_of_year == 54
    assert cal[dt.date(2000, 1, 1)].day_name == "Saturday" and cal[dt.date(2000, 1, 1)].business_day_of_month == 0
    assert cal[dt.date(2000, 7, 4)].is_holiday == "Y" and cal[dt.date(2000, 7, 4)].is_business_day == "N"
    assert cal[dt.date(2000, 1, 3)].is_first_business_day_of_month == "Y"
    assert cal[dt.date(2000, 1, 31)].is_last_business_day_of_month == "Y"


def test_shared_dir_comes_from_the_session(spark):
    assert shared_dir(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_activity_fact_counts_null_sites_held_back(spark):
    from starweave.plans.activity import publish_activity_daily

    # Made-up usage events: a repeated delivery, a NULL site twice and a lower-case activity.
    t = dt.datetime(2024, 1, 1, 8)
    rows = [(1, "l1 ", t, "Login"), (1, "l1 ", t, "Login"), (2, None, t, "Login"), (2, None, t, "Login"), (3, None, t, "Export"), (4, "L1", t, "login")]
    usage = spark.createDataFrame(rows, "usage_id bigint, location string, used_at timestamp_ntz, activity string")
    wh = _wh(spark)
    result = publish_activity_daily(wh, usage)
    assert result.stats.held_back == 2
    assert [tuple(r) for r in wh.read("fact_activity_daily").collect()] == [("L1", t.date(), 1, 0)]


def test_source_gate_writes_nothing(spark):
    wh = _wh(spark)
    dup = spark.createDataFrame([(1, "a"), (1, "b")], "id int, v string")
    with pytest.raises(KeyGateError):
        run_load(wh, SPEC, dup, gate="source")
    assert not wh.exists("t")
    assert not os.path.exists(wh.root.replace("file:", "") + "/t")


def test_calendar_job_spans_whole_years_of_orders(spark):
    from starweave.plans.calendar import dim_calendar_job
    from starweave_testing import duck

    lo, hi = duck("sf0.01").sql("SELECT min(year(order_date)), max(year(order_date)) FROM sales_line").fetchall()[0]
    cal = dim_calendar_job(spark, source_dir("sf0.01"))
    assert cal.count() == (dt.date(hi, 12, 31) - dt.date(lo, 1, 1)).days + 1
    assert cal.filter("is_business_day = 'Y' AND day_of_week IN (1, 7)").count() == 0


def test_publish_returns_rejected_rows_and_writes_nothing(spark):
    from starweave.sinks.warehouse import publish

    wh = _wh(spark)
    dup = spark.createDataFrame([(1, "a"), (1, "b")], "id int, v string")
    out = publish(wh, SPEC, lambda: dup)
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a"), (1, "b")]
    assert not wh.exists("t")
    assert [r.status for r in wh.read(AUDIT_TABLE).collect()] == ["Failure"]


def test_refresh_with_same_schema_repoints_in_place(spark):
    wh = _wh(spark)
    run_load(wh, SPEC, spark.createDataFrame([(1, "a")], "id int, v string"))
    first = wh.location("t")
    run_load(wh, SPEC, spark.createDataFrame([(2, "b"), (3, "c")], "id int, v string"))
    assert wh.location("t") != first
    assert sorted(tuple(r) for r in wh.read("t").collect()) == [(2, "b"), (3, "c")]


def test_declare_tables_if_absent_or_by_replacement(spark):
    from starweave.plans.catalog import PUBLISHED, declare_tables, declared_schema, spec

    wh = _wh(spark)
    first = {r.table_name: r.created for r in declare_tables(wh).collect()}
    assert set(first) == set(PUBLISHED) and all(first.values())
    assert wh.read("dim_product").schema == declared_schema("dim_product")
    descriptions = {c.name: c.description for c in spark.catalog.listColumns(f"{wh.namespace}.dim_product")}
    assert descriptions["catalog_no"].startswith("Long catalog number")
    run_load(wh, spec("dim_channel"), spark.createDataFrame([("X", "n", "g", "s")], declared_schema("dim_channel")))
    again = {r.table_name: r.created for r in declare_tables(wh).collect()}
    assert not any(again.values()) and wh.read("dim_channel").count() == 1
    declare_tables(wh, replace=True)
    assert wh.read("dim_channel").count() == 0


def test_published_tables_are_compressed_with_zstd(spark):
    wh = Warehouse.fresh(spark, "codec")
    for spec in (TableSpec("plain", ("id",)), TableSpec("cut", ("id",), part_by="id div 3")):
        for _ in range(2):
            wh.upsert(spec, spark.range(9))
        files = wh.read(spec.name).inputFiles()
        assert files and all(f.endswith(".zstd.parquet") for f in files)
