"""Physical plans stay on the JVM, push filters into the scans and never fall back to nested-loop joins."""

from __future__ import annotations

import pytest

from starweave_testing import source_dir
from starweave.plans import contacts, feeds, orders, reports
from starweave.sources.tables import Sources

BANNED = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "build",
    [
        lambda s: orders.fact_sales_line_from(s),
        lambda s: orders.sales_line_contract_matches(s.sales_line, s.product_catalog, s.contract_category, s.category_product),
        lambda s: orders.fact_purchase_line_from(s),
        lambda s: contacts.build_dim_contact_b(s.member_contact, s.master_person, contacts.build_dim_contact_a(s.person_contact)),
        lambda s: reports.top_products_by_location(orders.fact_sales_line_from(s)),
    ],
)
def test_no_nested_loop_or_python(spark, build):
    plan = _plan(build(Sources(spark, source_dir("sf0.01"))))
    for word in BANNED:
        assert word not in plan


def test_snapshot_bound_reaches_the_scan(spark):
    plan = _plan(feeds.sales_line_snapshot_as_of(Sources(spark, source_dir("sf0.01")).sales_line))
    assert "PushedFilters: [IsNotNull(loaded_at), LessThan(loaded_at," in plan


def test_channel_dimension_reads_only_its_columns(spark):
    plan = _plan(orders.build_dim_channel(Sources(spark, source_dir("sf0.01")).sales_line))
    assert "ReadSchema: struct<channel:string,channel_name:string,channel_group:string,channel_subgroup:string>" in plan


def test_an_upsert_reads_only_the_parts_it_touches(spark):
    from starweave.sinks.warehouse import TableSpec, Warehouse

    wh = Warehouse.fresh(spark, "part_plan")
    spec = TableSpec("t", ("k",), part_by="k div 1000")
    wh.upsert(spec, spark.range(0, 5000).selectExpr("id AS k", "1 AS v"))
    batch = spark.range(4500, 6000).selectExpr("id AS k", "2 AS v")
    old = wh.read_touched(spec, batch)
    assert len(wh.read("t").inputFiles()) == 5 and "PartitionFilters: [isnotnull(_part#" in _plan(old) and "= 4@v" in _plan(old)
    assert old.count() == 1000
    stats = wh.upsert(spec, batch)
    assert (stats.inserted, stats.updated, stats.rows_written, wh.read("t").count()) == (1000, 500, 2000, 6000)


def test_signin_cutoff_reaches_the_scan(spark):
    from starweave.plans.activity import build_fact_login_daily

    s = Sources(spark, source_dir("sf0.01"))
    plan = _plan(build_fact_login_daily(s.sign_in, s.person_contact, s.site_master))
    assert "PushedFilters: [IsNotNull(at), GreaterThan(at," in plan
