"""Raw feed maintenance: versions, snapshots, diffs, key checks and incremental upserts.

The sales feed re-sends lines with later load times, and the purchase feed
re-sends order lines with later change times. These jobs keep line-keyed
copies current, reconstruct past states, and check keys before loads.
"""

from __future__ import annotations

import time
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starweave.functions import ts_literal
from starweave.operators.quality import (
    KeyGateError,
    GateReport,
    bounded_preview,
    duplicate_keys,
    gate_checks,
    null_keys,
    rows_with_repeated_key,
    table_diff,
)
from starweave.operators.versions import latest_rows_with_ties, latest_version, snapshot_as_of, version_changes
from starweave.session import ensure_checkpoint_dir
from starweave.sinks.warehouse import AuditContext, TableSpec, Warehouse, run_load
from starweave.sources.tables import Sources

SALES_KEY = ("line_id",)
PURCHASE_KEY = ("original_order_no", "line_no")
SNAPSHOT_AT = "2025-01-01 00:00:00"
DIFF_LEFT_AT = "2024-01-01 00:00:00"
DIFF_RIGHT_AT = "2025-01-01 00:00:00"
DIFF_COLUMNS = ["line_id", "order_date", "status", "qty", "amount"]
PURCHASE_SPLIT_AT = "2022-01-01 00:00:00"
PREVIEW_ROWS = 100
PREVIEW_COLUMNS = ["line_id", "loaded_at", "ordered_at", "status", "location", "amount"]
MEMBER_REFERENCE_COLUMNS = ["xref", "email", "master_id"]

# Line-keyed copies of the feeds are upserted again and again, so they are kept in parts by key: a part holds ten
# million sales lines, or the lines of a million purchase orders. New and re-sent lines mostly fall into a few of them.
SALES_FEED = TableSpec("sales_line_current", SALES_KEY, part_by="line_id div 10000000")
PURCHASE_FEED = TableSpec("purchase_line_current", PURCHASE_KEY, part_by="substring(original_order_no, 1, 5)")


# ---- versions and snapshots --------------------------------------------------------


def sales_line_latest_version(sales_line: DataFrame) -> DataFrame:
    return latest_rows_with_ties(sales_line, SALES_KEY, "loaded_at")


def sales_line_snapshot_as_of(sales_line: DataFrame, at: str = SNAPSHOT_AT) -> DataFrame:
    return snapshot_as_of(sales_line, SALES_KEY, "loaded_at", ts_literal(at))


def sales_feed_diff(sales_line: DataFrame, left_at: str = DIFF_LEFT_AT, right_at: str = DIFF_RIGHT_AT) -> DataFrame:
    """Rows that differ between two snapshots of the feed, compared on ``DIFF_COLUMNS`` only."""
    compared = sales_line.select(*DIFF_COLUMNS, "loaded_at")
    left = sales_line_snapshot_as_of(compared, left_at).select(*DIFF_COLUMNS)
    right = sales_line_snapshot_as_of(compared, right_at).select(*DIFF_COLUMNS)
    return table_diff(left, right)


def purchase_version_changes(purchase_line: DataFrame) -> DataFrame:
    return version_changes(
        purchase_line,
        PURCHASE_KEY,
        "changed_at",
        {"status_changed": ["line_status", "order_status"], "amount_changed": ["amount"]},
    )


def sales_line_resend_changes(sales_line: DataFrame) -> DataFrame:
    """Re-sent sales-line versions whose status, quantity or amount differ from the version before."""
    return version_changes(
        sales_line,
        SALES_KEY,
        "loaded_at",
        {"status_changed": ["status"], "qty_changed": ["qty"], "amount_changed": ["amount"]},
    )


def purchase_current_before(purchase_line: DataFrame, at: str = PURCHASE_SPLIT_AT) -> DataFrame:
    """Current version of each purchase line among versions changed before ``at``."""
    return latest_version(purchase_line.filter(F.col("changed_at") < ts_literal(at)), PURCHASE_KEY, "changed_at")


def purchase_current_from(purchase_line: DataFrame, at: str = PURCHASE_SPLIT_AT) -> DataFrame:
    """Current version of each purchase line among versions changed at or after ``at``."""
    return latest_version(purchase_line.filter(F.col("changed_at") >= ts_literal(at)), PURCHASE_KEY, "changed_at")


# ---- batched upserts --------------------------------------------------------------

def batch_metrics(pending: DataFrame, keys: list[str], base_total: int) -> DataFrame:
    """Per batch: collapsed rows, keys inserted, keys updated and table size afterwards.

    ``pending`` has the key columns, ``_batch`` and ``_stored``, which is NULL
    for keys that the table lacks. Such a key is inserted by the first pending
    batch that carries it; every other occurrence is an update, even with
    unchanged values.
    """
    pairs = pending.select(*keys, "_batch", F.col("_stored").isNull().alias("_new")).distinct()
    first = pairs.groupBy(*keys).agg(F.min("_batch").alias("_first"))
    inserted = (F.col("_batch") == F.col("_first")) & F.col("_new")
    per = pairs.join(first, keys).groupBy(F.col("_batch").alias("load_date")).agg(
        F.count(F.lit(1)).alias("batch_rows"), F.count_if(inserted).alias("inserted")
    )
    per = per.withColumn("updated", F.col("batch_rows") - F.col("inserted"))
    # One row per batch day: the running total is a window over a table bounded by the number of days.
    w = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per.withColumn("total_after", (F.lit(base_total) + F.sum("inserted").over(w)).cast("bigint")).select(
        "load_date", "batch_rows", "inserted", "updated", "total_after"
    )


def upsert_batches(
    wh: Warehouse,
    spec: TableSpec,
    feed: DataFrame,
    order_col: str,
    context: AuditContext = AuditContext(sub_module="feeds"),
    max_delay: str | None = None,
) -> DataFrame:
    """Apply the feed's daily batches (calendar date of ``order_col``) in order, never deleting.

    The batches not yet applied are applied together in one merge. Because
    a stored row is replaced only by a row with a later or equal
    ``order_col``, applying batches together or one by one in date order
    gives the same table, and re-applying any batch changes nothing; the
    table is rewritten once instead of once per day. Each batch is still
    checked on its own: within a batch repeats collapse to one row per key,
    and a batch with a NULL key stops the run there, after the batches
    before it. One audit row is appended per batch, with the time of the
    merge that applied it, also when a run is stopped and started again.

    The table itself tells what is still to be applied: the rows whose key it
    lacks or holds with an earlier ``order_col``. So a rerun resumes where a
    stopped one ended, and a row that arrives late for a day already applied
    is applied too. ``max_delay`` (such as ``"30 days"``) promises that no row
    joins the feed later than that after newer ones; then only the end of the
    feed, and the parts of the table that it touches, are read.

    Returns the per-batch metrics of the batches applied in this call.
    """
    wh.recover(spec.name)
    batched = feed.withColumn("_batch", F.to_date(order_col))
    if not wh.exists(spec.name):
        return _apply_batches(wh, spec, batched.withColumn("_stored", F.lit(None).cast(feed.schema[order_col].dataType)), order_col, context)
    table = wh.read(spec.name)
    if max_delay is not None:
        newest = table.agg(F.max(order_col)).first()[0]
        if newest is not None:
            batched = batched.filter(F.col(order_col) >= F.lit(newest).cast(feed.schema[order_col].dataType) - F.expr(f"INTERVAL {max_delay}"))
        table = wh.read_touched(spec, batched)
    stored = table.select(*spec.keys, F.col(order_col).alias("_stored"))
    newer = F.col("_stored").isNull() | (F.col(order_col) > F.col("_stored"))
    with wh.staged(batched.join(stored, list(spec.keys), "left").filter(newer).select(*batched.columns, "_stored"), spec.name) as pending:
        return _apply_batches(wh, spec, pending, order_col, context)


def _apply_batches(wh: Warehouse, spec: TableSpec, pending: DataFrame, order_col: str, context: AuditContext) -> DataFrame:
    """Merge the ``pending`` rows into the table, up to the first batch with a NULL key."""
    keys, spark = list(spec.keys), wh.spark
    trigger, t0 = datetime.now(timezone.utc), time.monotonic()
    # Gate every pending batch in one pass; duplicates cannot survive collapsing, NULL keys can.
    stop_at, stop_rows = null_keys(pending, keys).agg(F.min("_batch"), F.count(F.lit(1))).first()
    applicable = pending.filter(F.col("_batch") < F.lit(stop_at)) if stop_at is not None else pending

    ensure_checkpoint_dir(spark)
    metrics = batch_metrics(applicable, keys, wh.read(spec.name).count() if wh.exists(spec.name) else 0).checkpoint()
    batches = metrics.orderBy("load_date").collect()

    def logged(day: object, rows: int, error: Exception | None = None) -> tuple:
        failure = (None, None) if error is None else (type(error).__name__, str(error))
        return (context.app_id or spark.sparkContext.applicationId, context.module, f"{context.sub_module}:{day}", spec.name,
                "Failure" if error else "Success", rows, time.monotonic() - t0, trigger, *failure, None)

    if batches:
        latest = latest_version(applicable.drop("_batch", "_stored"), keys, order_col)
        try:
            wh.upsert(spec, latest, newer_than=order_col, log_rows=lambda _: [logged(b["load_date"], b["batch_rows"]) for b in batches])
        except Exception as exc:
            wh.append_audit(spec.name, [logged(b["load_date"], 0, exc) for b in batches])
            raise
    if stop_at is not None:
        error = KeyGateError(f"{spec.name} batch {stop_at}", GateReport(tuple(keys), 0, int(stop_rows)))
        wh.append_audit(spec.name, [logged(stop_at, 0, error)])
        raise error
    return metrics


# ---- jobs --------------------------------------------------------------------------


def sales_line_latest_version_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Every sales row at its line's latest load time; ties all stay."""
    return sales_line_latest_version(Sources(spark, source_root).sales_line)


def sales_line_snapshot_as_of_job(spark: SparkSession, source_root: str) -> DataFrame:
    """The sales feed as it stood at the configured past load time."""
    return sales_line_snapshot_as_of(Sources(spark, source_root).sales_line)


def table_diff_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Rows that differ between two past snapshots of the sales feed."""
    return sales_feed_diff(Sources(spark, source_root).sales_line)


def purchase_version_changes_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Re-sent purchase lines whose status or amount changed from the version before."""
    return purchase_version_changes(Sources(spark, source_root).purchase_line)


def sales_line_resend_changes_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Re-sent sales lines whose status, quantity or amount changed from the version before."""
    return sales_line_resend_changes(Sources(spark, source_root).sales_line)


def duplicate_keys_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Purchase-line keys that occur on more than one raw row, with their row counts."""
    return duplicate_keys(Sources(spark, source_root).purchase_line, list(PURCHASE_KEY))


def null_keys_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Member contacts with a NULL in any of the reference columns."""
    return null_keys(Sources(spark, source_root).member_contact, MEMBER_REFERENCE_COLUMNS)


def offending_rows_preview_job(spark: SparkSession, source_root: str) -> DataFrame:
    """At most 100 raw sales rows whose line id repeats, in key order."""
    sl = Sources(spark, source_root).sales_line.select(*PREVIEW_COLUMNS)
    return bounded_preview(rows_with_repeated_key(sl, list(SALES_KEY)), PREVIEW_ROWS, ["line_id", "loaded_at"])


def sales_line_key_gate_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Report both gate checks for the raw feed on line_id, then attempt the load.

    A failing check rejects the load (audited as a failure, nothing written);
    the report is returned either way.
    """
    sl = Sources(spark, source_root).sales_line
    ensure_checkpoint_dir(spark)
    report = gate_checks(sl, list(SALES_KEY)).checkpoint()
    wh = Warehouse.fresh(spark, "sales_line_gate")
    run_load(wh, TableSpec("sales_line_raw", SALES_KEY), sl, gate="source", raise_errors=False)
    return report


def sales_line_upsert_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Upsert the sales feed's daily batches into an initially absent line-keyed table; read it back."""
    wh = Warehouse.fresh(spark, "sales_line_upsert")
    upsert_batches(wh, SALES_FEED, Sources(spark, source_root).sales_line, "loaded_at")
    return wh.read(SALES_FEED.name)


def upsert_load_metrics_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Per-batch inserted/updated/total counts of the daily sales-feed upsert."""
    wh = Warehouse.fresh(spark, "upsert_metrics")
    return upsert_batches(wh, SALES_FEED, Sources(spark, source_root).sales_line, "loaded_at")


def purchase_line_upsert_bootstrap_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Upsert purchase lines into a target that does not exist yet; it is created from the source schema."""
    wh = Warehouse.fresh(spark, "purchase_bootstrap")
    source = purchase_current_before(Sources(spark, source_root).purchase_line)
    run_load(wh, PURCHASE_FEED, source, mode="upsert")
    return wh.read(PURCHASE_FEED.name)
