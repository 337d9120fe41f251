"""The nightly star build: every published table, in dependency order, each with its audit row.

Only two chains depend on each other: contacts (A, then B, then golden) and
locations (A, then B, then golden). Dependent loads read their inputs back
from the catalog, as published, rather than recomputing them. A failing
load is audited and reported but does not stop unrelated loads; a load
whose input failed is reported as failed too. The nightly build makes each
table from scratch by full refresh, so a rerun after a stop gives the same
tables; ``upsert_star`` updates the published ones in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions import is_blank
from starweave.plans.activity import AS_OF_YEAR, build_fact_activity_daily, build_fact_login_daily, publish_activity_daily
from starweave.plans.calendar import dim_calendar_from
from starweave.plans.catalog import PUBLISHED, column_comments, declare_tables, spec
from starweave.plans.contacts import build_dim_contact_a, build_dim_contact_b, golden_contact_rows
from starweave.plans.locations import build_dim_location, build_dim_location_a, build_dim_location_b
from starweave.plans.orders import (
    build_dim_business_line,
    build_dim_channel,
    build_dim_product,
    fact_purchase_line_from,
    fact_sales_line_from,
)
from starweave.sinks.warehouse import AuditContext, LoadResult, Warehouse, run_load
from starweave.sources.tables import Sources

# Load order: independent tables first, each dependent table after its inputs.
BUILD_ORDER = (
    "dim_channel",
    "dim_business_line",
    "dim_product",
    "fact_sales_line",
    "fact_login_daily",
    "dim_location_a",
    "dim_contact_a",
    "dim_calendar",
    "dim_contact_b",
    "dim_location_b",
    "fact_purchase_line",
    "fact_activity_daily",
    "dim_location",
    "dim_contact",
)
DEPENDS_ON = {
    "dim_contact_b": ("dim_contact_a",),
    "dim_contact": ("dim_contact_a", "dim_contact_b"),
    "dim_location_b": ("dim_location_a",),
    "dim_location": ("dim_location_a", "dim_location_b"),
}


def _builders(src: Sources, read: Callable[[str], DataFrame], as_of_year: int = AS_OF_YEAR) -> dict[str, Callable[[], DataFrame]]:
    """How each table is made from the extracts and, through ``read``, from the tables it depends on."""
    as_of = f"{as_of_year}-12-31 23:59:59"
    return {
        "dim_channel": lambda: build_dim_channel(src.sales_line),
        "dim_business_line": lambda: build_dim_business_line(src.sales_line),
        "dim_product": lambda: build_dim_product(src.product_catalog),
        "fact_sales_line": lambda: fact_sales_line_from(src, as_of_year),
        "fact_login_daily": lambda: build_fact_login_daily(src.sign_in, src.person_contact, src.site_master, as_of_year),
        "fact_activity_daily": lambda: build_fact_activity_daily(src.usage_event),
        "dim_location_a": lambda: build_dim_location_a(src.site_master, as_of),
        "dim_contact_a": lambda: build_dim_contact_a(src.person_contact),
        "dim_calendar": lambda: dim_calendar_from(src.spark, src),
        "dim_contact_b": lambda: build_dim_contact_b(src.member_contact, src.master_person, read("dim_contact_a")),
        "dim_location_b": lambda: build_dim_location_b(src.facility, read("dim_location_a"), as_of),
        "fact_purchase_line": lambda: fact_purchase_line_from(src, as_of_year),
        "dim_location": lambda: build_dim_location(read("dim_location_a"), read("dim_location_b")),
        "dim_contact": lambda: golden_contact_rows(read("dim_contact_a"), read("dim_contact_b")),
    }


def _context(spark: SparkSession, name: str) -> AuditContext:
    return AuditContext(sub_module=name, app_id=f"{spark.sparkContext.applicationId}:{uuid.uuid4().hex[:8]}")


def run_when_ready(
    names: Sequence[str], load: Callable[[str, Mapping[str, LoadResult]], LoadResult], parallel_loads: int
) -> dict[str, LoadResult]:
    """Run each load as soon as the loads it depends on are done, up to ``parallel_loads`` as concurrent Spark jobs."""
    waiting, running, results = list(names), {}, {}
    with ThreadPoolExecutor(max_workers=max(1, parallel_loads)) as pool:
        while waiting or running:
            for name in [n for n in waiting if all(d in results for d in DEPENDS_ON.get(n, ()))]:
                waiting.remove(name)
                running[pool.submit(load, name, results)] = name
            for done in wait(running, return_when=FIRST_COMPLETED).done:
                results[running.pop(done)] = done.result()
    return results


def build_star(
    spark: SparkSession,
    src: Sources,
    wh: Warehouse,
    context: AuditContext | None = None,
    parallel_loads: int = 4,
    as_of_year: int = AS_OF_YEAR,
) -> list[LoadResult]:
    """Run the fourteen full-refresh loads into ``wh`` and return their outcomes in load order.

    A load starts when its inputs are published; on a cluster the small
    dimensions then load while a large fact is still running. A load whose
    input failed is reported as failed without running.
    """
    ctx = context or _context(spark, "nightly")
    builders = _builders(src, wh.read, as_of_year)

    def load(name: str, results: Mapping[str, LoadResult]) -> LoadResult:
        missing = [d for d in DEPENDS_ON.get(name, ()) if results[d].status != "Success"]
        if missing:
            err = RuntimeError(f"{name} not loaded: input(s) {', '.join(missing)} failed")
            wh.append_audit(name, [(ctx.app_id, ctx.module, ctx.sub_module, name, "Failure", 0, 0.0, None, type(err).__name__, str(err), None)])
            return LoadResult(name, "Failure", 0, 0.0, None, err)
        if name == "fact_activity_daily":
            return publish_activity_daily(wh, src.usage_event, context=ctx, raise_errors=False)
        return run_load(wh, spec(name), builders[name], context=ctx, raise_errors=False)

    results = run_when_ready(BUILD_ORDER, load, parallel_loads)
    return [results[n] for n in BUILD_ORDER]


def upsert_star(
    spark: SparkSession, src: Sources, wh: Warehouse, context: AuditContext | None = None, parallel_loads: int = 4
) -> DataFrame:
    """Bring a published star up to date in upsert mode and report, per table, what that changed.

    Covers all tables but the calendar, which is only ever made anew. A table
    that others are built from is written once as it comes from the extracts:
    they read that, not the published table, which also holds retained rows.
    A load that fails its key gate leaves its table as it was.

    ``updated`` counts matched rows that got another value, ``retained`` the
    rows whose key the extracts no longer give.
    """
    ctx = context or _context(spark, "upsert")
    inputs: dict[str, DataFrame] = {}
    builders = _builders(src, inputs.__getitem__)
    shared = {d for needed in DEPENDS_ON.values() for d in needed}
    names = [n for n in BUILD_ORDER if n != "dim_calendar"]

    with ExitStack() as written:

        def source(name: str) -> DataFrame:
            if name in shared:
                inputs[name] = written.enter_context(wh.staged(builders[name](), name))
                return inputs[name]
            return builders[name]()

        def load(name: str, _: Mapping[str, LoadResult]) -> LoadResult:
            return run_load(wh, spec(name), lambda: source(name), mode="upsert", context=ctx, raise_errors=False)

        results = run_when_ready(names, load, parallel_loads)

    def report(name: str) -> tuple:
        rows, stats = wh.read(name).count() if wh.exists(name) else 0, results[name].stats
        counts = (stats.inserted, stats.changed, rows - stats.inserted - stats.updated) if stats else (0, 0, 0)
        return (name, results[name].status, *counts, rows)

    return spark.createDataFrame(
        [report(n) for n in names], "table_name STRING, status STRING, inserted BIGINT, updated BIGINT, retained BIGINT, rows_after BIGINT"
    )


def outcome_frame(spark: SparkSession, results: list[LoadResult]) -> DataFrame:
    """One row per load: table name, status and rows written (a small report of the run)."""
    return spark.createDataFrame(
        [(r.table, r.status, int(r.rows_written)) for r in results], "table_name STRING, status STRING, rows_written BIGINT"
    )


def nightly_star_build_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Publish the whole star schema in dependency order and report each table's outcome."""
    wh = Warehouse.fresh(spark, "star")
    return outcome_frame(spark, build_star(spark, Sources(spark, source_root), wh))


def load_audit_job(spark: SparkSession, source_root: str) -> DataFrame:
    """The run-log rows one nightly build appended (earlier rows of the log stay)."""
    wh = Warehouse.fresh(spark, "audit")
    ctx = _context(spark, "nightly")
    build_star(spark, Sources(spark, source_root), wh, ctx)
    return wh.audit().filter(F.col("app_id") == F.lit(ctx.app_id))


#: Declared references: (table, column, table referred to, its column).
REFERENCES = (
    ("dim_contact_a", "base_location", "dim_location_a", "location"),
    ("dim_location_b", "xref", "dim_location_a", "location"),
    ("fact_activity_daily", "location", "dim_location_a", "location"),
    ("fact_login_daily", "location", "dim_location_a", "location"),
    ("fact_sales_line", "location", "dim_location_a", "location"),
    ("dim_contact_b", "xref", "dim_contact_a", "contact_key"),
    ("fact_login_daily", "contact_key", "dim_contact_a", "contact_key"),
    ("fact_sales_line", "contact_key", "dim_contact_a", "contact_key"),
    ("dim_contact_a", "stitched_id", "dim_contact", "stitched_id"),
    ("dim_contact_b", "stitched_id", "dim_contact", "stitched_id"),
    ("dim_location_a", "stitched_id", "dim_location", "stitched_id"),
    ("dim_location_b", "stitched_id", "dim_location", "stitched_id"),
    ("fact_sales_line", "business_line_key", "dim_business_line", "business_line_key"),
    ("fact_sales_line", "channel", "dim_channel", "channel"),
    ("fact_sales_line", "product_key", "dim_product", "product_key"),
    ("fact_purchase_line", "facility_key", "dim_location_b", "facility_key"),
    ("fact_purchase_line", "contact_no", "dim_contact_b", "contact_no"),
)


def check_references(tables: Mapping[str, DataFrame], references: Sequence[tuple[str, str, str, str]] = REFERENCES) -> DataFrame:
    """Count the empty and the dangling values of every reference between ``tables``.

    Rows are counted per value before the look-up, so a value that most rows share is one row there.
    """

    def check(table: str, column: str, target: str, target_column: str) -> DataFrame:
        values = tables[table].groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        known = tables[target].select(F.col(target_column).alias("known")).distinct()
        empty = is_blank(F.col("value").cast("string"))
        dangling = ~empty & F.col("known").isNull()

        def rows(test: F.Column) -> F.Column:
            return F.coalesce(F.sum(F.when(test, F.col("n"))), F.lit(0)).cast("bigint")

        return values.join(known, F.col("value") == F.col("known"), "left").agg(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            rows(F.lit(True)).alias("row_count"),
            rows(empty).alias("empty_rows"),
            rows(dangling).alias("dangling_rows"),
            F.count_if(dangling).alias("dangling_values"),
        )

    return reduce(DataFrame.unionByName, (check(*r) for r in references))


def star_reference_check_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Check all references between the star tables, which no load enforces.

    The tables are written once without their key gates, so that the check also covers those a gate would reject.
    """
    src = Sources(spark, source_root)
    wh = Warehouse.fresh(spark, "references")
    builders = _builders(src, wh.read)
    needed = {t for table, _, target, _ in REFERENCES for t in (table, target)}
    for name in BUILD_ORDER:
        if name in needed:
            wh.write_version(name, builders[name](), keys=())
    return check_references({name: wh.read(name) for name in needed})


def declared_tables_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Declare the fourteen typed, documented tables, then load them; report declared and loaded shape.

    Shows that the declared column types survive the full refresh: each row
    gives the declared column count, whether the load kept exactly the
    declared schema, and the rows loaded.
    """
    wh = Warehouse.fresh(spark, "declared")
    declared = {r["table_name"]: r for r in declare_tables(wh).collect()}
    before = {n: [(f.name, f.dataType.simpleString()) for f in wh.read(n).schema.fields] for n in PUBLISHED}
    results = build_star(spark, Sources(spark, source_root), wh)
    rows = []
    for r in results:
        after = [(f.name, f.dataType.simpleString()) for f in wh.read(r.table).schema.fields]
        rows.append((r.table, int(declared[r.table]["columns"]), bool(declared[r.table]["created"]), after == before[r.table], r.status, int(r.rows_written)))
    return spark.createDataFrame(
        rows, "table_name STRING, columns INT, created BOOLEAN, schema_kept BOOLEAN, status STRING, rows_written BIGINT"
    )


def column_documentation_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Declare all tables, publish the star by full refresh and read every column's description from the catalog.

    Declared tables keep their descriptions through the refresh, also where the key gate rejects a load.
    """
    wh = Warehouse.fresh(spark, "docs")
    src = Sources(spark, source_root)
    declare_tables(wh)
    build_star(spark, src, wh)
    frames = [column_comments(wh, n) for n in PUBLISHED]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
