"""Structured Streaming versions of the feed jobs.

Each job reads a raw extract as a file stream and keeps a published table
current. State lives in Spark's checkpointed state store or in the target
table itself, and every micro-batch write is idempotent, so a query stopped
at any point resumes from its checkpoint without counting a row twice or
losing one:

* keyed "latest version" tables are upserted per batch with a guard that
  only a later version replaces a stored one, so replaying a batch is a
  no-op and arrival order does not matter;
* running counts are streaming aggregations in update mode whose changed
  groups replace the stored rows (absolute values, not increments);
* result tables are kept in parts by key, so each micro-batch reads and
  replaces only the parts that its changed rows fall into;
* de-duplicated events go to a file sink, which commits each batch once.

Repeat suppression that must hold "however late a copy arrives" keeps every
seen id in state; on a cluster use the RocksDB state store provider so that
state spills to local disk and is checkpointed to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions import norm_key
from starweave.operators.versions import latest_version
from starweave.plans.activity import AS_OF_YEAR, BY_MONTH, LOGIN_ACTIVITY, VITALS_ACTIVITY, login_counts_by_site, signin_cutoff
from starweave.plans.catalog import conform
from starweave.plans.feeds import PURCHASE_FEED, SALES_FEED
from starweave.sinks.files import is_directory
from starweave.sinks.warehouse import TableSpec, Warehouse

#: Sign-ins so far of each person at each unit and day, from which the daily counts per site follow.
UNIT_COUNTS = TableSpec("signin_unit_counts", ("person_id", "unit_id", "day"), part_by=BY_MONTH)


def table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of extract ``name`` under ``root`` (a ``<name>.parquet`` file or folder).

    The schema is taken from the files once, up front; a stream never
    infers it per batch.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def _checkpoint_dir(wh: Warehouse, query: str) -> str:
    return f"{wh.root}/_checkpoints/{query}"


def _run(writer, wh: Warehouse, query: str) -> None:
    q = writer.option("checkpointLocation", _checkpoint_dir(wh, query)).trigger(availableNow=True).start()
    q.awaitTermination()


def upsert_latest_stream(wh: Warehouse, stream: DataFrame, spec: TableSpec, order_col: str, query: str) -> DataFrame:
    """Keep ``spec`` holding each key's row with the greatest ``order_col`` as rows stream in."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        wh.upsert(spec, latest_version(batch, spec.keys, order_col), newer_than=order_col)

    _run(stream.writeStream.foreachBatch(apply), wh, query)
    return wh.read(spec.name)


def merge_aggregate_stream(wh: Warehouse, agg: DataFrame, spec: TableSpec, query: str, route=None) -> DataFrame:
    """Write a streaming aggregation in update mode: changed groups replace the stored rows.

    ``route`` optionally splits each batch into (rows for ``spec``, side
    table name, side rows) for groups that are held back.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            main = batch
            if route is not None:
                main, side_name, side, side_keys = route(batch)
                wh.upsert(TableSpec(side_name, side_keys), side)
            wh.upsert(spec, main)
        finally:
            batch.unpersist()

    _run(agg.writeStream.outputMode("update").foreachBatch(apply), wh, query)
    return wh.read(spec.name)


# ---- jobs ---------------------------------------------------------------------------


def sales_line_stream_upsert(wh: Warehouse, sales_stream: DataFrame) -> DataFrame:
    return upsert_latest_stream(wh, sales_stream, SALES_FEED, "loaded_at", "sales_line_stream_upsert")


def purchase_line_stream_latest(wh: Warehouse, purchase_stream: DataFrame) -> DataFrame:
    return upsert_latest_stream(wh, purchase_stream, PURCHASE_FEED, "changed_at", "purchase_line_stream_latest")


def signin_stream_dedupe(wh: Warehouse, sign_in_stream: DataFrame, max_lateness: str | None = None) -> DataFrame:
    """Pass each sign-in id on once and append it to a file sink.

    By default a copy is dropped however late it arrives, so the state
    keeps every id seen. With ``max_lateness`` (for example ``"7 days"``)
    the state of an id expires once the sign-in-time watermark passes it;
    copies within that bound are still dropped, later ones pass again. Use
    it when copies are known to arrive within the bound.
    """
    out = f"{wh.root}/sign_in_unique"
    if max_lateness is None:
        unique = sign_in_stream.dropDuplicates(["sign_in_id"])
    else:
        event = "_event_time"
        unique = (
            sign_in_stream.withColumn(event, F.col("at").cast("timestamp"))
            .withWatermark(event, max_lateness)
            .dropDuplicatesWithinWatermark(["sign_in_id"])
            .drop(event)
        )
    _run(unique.writeStream.format("parquet").option("path", out), wh, "signin_stream_dedupe")
    return wh.spark.read.parquet(out)


def signin_stream_daily_counts(
    wh: Warehouse, sign_in_stream: DataFrame, person_contact: DataFrame, site_master: DataFrame, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Daily sign-ins per current site and contact, updated as sign-ins arrive; late ones still count.

    The stream only counts sign-ins per person, unit and day. A batch stores
    the counts that changed and joins those of the days it touched with the
    contacts and sites, so a busy site is a number of counts, never its sign-ins.
    """
    # Copies of an id are identical, so the cutoff runs first and the dedupe state holds only recent ids.
    recent = sign_in_stream.filter(signin_cutoff(as_of_year) & F.col("person_id").isNotNull() & F.col("unit_id").isNotNull())
    counts = recent.dropDuplicates(["sign_in_id"]).groupBy("person_id", "unit_id", F.to_date("at").alias("day")).agg(F.count(F.lit(1)).alias("sign_ins"))
    fact = TableSpec("fact_login_daily", ("location", "contact_key", "day"), part_by=BY_MONTH)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            wh.upsert(UNIT_COUNTS, batch)
            touched = wh.read_touched(UNIT_COUNTS, batch).join(batch.select("day").distinct(), "day", "left_semi")
            wh.upsert(fact, login_counts_by_site(touched, "sign_ins", person_contact, site_master))
        finally:
            batch.unpersist()

    _run(counts.writeStream.outputMode("update").foreachBatch(apply), wh, "signin_stream_daily_counts")
    return conform(wh.read(fact.name), "fact_login_daily")


def usage_stream_activity_daily(wh: Warehouse, usage_stream: DataFrame) -> DataFrame:
    """Per-site daily login and vitals counts from the usage stream; NULL-site events are counted aside."""
    events = usage_stream.dropDuplicates(["usage_id"])
    agg = events.groupBy(norm_key("location").alias("location"), F.to_date("used_at").alias("day")).agg(
        F.count_if(F.col("activity") == F.lit(LOGIN_ACTIVITY)).cast("bigint").alias("logins"),
        F.count_if(F.col("activity") == F.lit(VITALS_ACTIVITY)).cast("bigint").alias("vitals"),
        F.count(F.lit(1)).alias("events"),
    )

    def route(batch: DataFrame):
        held = batch.filter(F.col("location").isNull()).select("day", F.col("events").alias("held_back"))
        return batch.filter(F.col("location").isNotNull()).drop("events"), "usage_held_back", held, ("day",)

    out = merge_aggregate_stream(
        wh, agg, TableSpec("fact_activity_daily", ("location", "day"), part_by=BY_MONTH), "usage_stream_activity_daily", route=route
    )
    return conform(out, "fact_activity_daily")


def usage_held_back_total(wh: Warehouse) -> int:
    """Events held back so far because their site was NULL."""
    if not wh.exists("usage_held_back"):
        return 0
    return int(wh.read("usage_held_back").agg(F.coalesce(F.sum("held_back"), F.lit(0))).first()[0])


def signin_stream_running_totals(wh: Warehouse, sign_in_stream: DataFrame) -> DataFrame:
    """Per-person totals with first and last sign-in dates as keyed streaming state."""
    s = sign_in_stream.dropDuplicates(["sign_in_id"]).filter(F.col("person_id").isNotNull())
    d = F.to_date("at")
    agg = s.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("total"), F.min(d).alias("created_date"), F.max(d).alias("last_active")
    )
    return merge_aggregate_stream(wh, agg, TableSpec("signin_profile", ("person_id",), part_by="person_id div 10000000"), "signin_stream_running_totals")


def signin_stream_windowed_watermark(
    wh: Warehouse, sign_in_stream: DataFrame, site_master: DataFrame, lateness: str = "2 days", window: str = "1 hour"
) -> DataFrame:
    """Final hourly sign-in counts per site, emitted once the watermark passes each hour.

    Copies are suppressed within the watermark; a row older than the
    watermark when it arrives is dropped. Windows still open at the end of
    the stream are not emitted, because they are not final yet.
    """
    # Event-time watermarks need a zoned timestamp; the extract's local times are read in the session zone.
    s = sign_in_stream.withColumn("_event", F.col("at").cast("timestamp"))
    s = s.withWatermark("_event", lateness).dropDuplicatesWithinWatermark(["sign_in_id"])
    # Counted per unit before the sites are looked up, so a busy site is joined as a few counts per hour.
    counts = s.groupBy(F.window("_event", window).alias("w"), "unit_id").agg(F.count(F.lit(1)).alias("_n"))
    sites = site_master.select(F.col("unit_id").alias("_uid"), norm_key("location").alias("location"))
    j = counts.join(sites, counts["unit_id"] == sites["_uid"])
    agg = j.groupBy(F.window("w", window).alias("w"), "location").agg(F.sum("_n").alias("sign_ins"))
    out = agg.select(
        "location",
        F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("w.end").cast("timestamp_ntz").alias("window_end"),
        "sign_ins",
    )
    path = f"{wh.root}/signin_hourly"
    _run(out.writeStream.outputMode("append").format("parquet").option("path", path), wh, "signin_stream_windowed_watermark")
    return wh.spark.read.parquet(path)


# ---- jobs over a folder of extracts -------------------------------------------------


def _wh(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse.fresh(spark, label)


def sales_line_stream_upsert_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Keep a line-keyed copy of the sales feed current from a file stream."""
    return sales_line_stream_upsert(_wh(spark, "sales_stream"), table_stream(spark, source_root, "sales_line"))


def purchase_line_stream_latest_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Keep the latest version of each purchase line from a file stream."""
    return purchase_line_stream_latest(_wh(spark, "purchase_stream"), table_stream(spark, source_root, "purchase_line"))


def signin_stream_dedupe_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Pass each sign-in once from a file stream into an append-only table."""
    return signin_stream_dedupe(_wh(spark, "signin_dedupe"), table_stream(spark, source_root, "sign_in"))


def signin_stream_daily_counts_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Keep daily sign-in counts per current site and contact current from a stream."""
    root = source_root.rstrip("/")
    return signin_stream_daily_counts(
        _wh(spark, "signin_daily"),
        table_stream(spark, source_root, "sign_in"),
        spark.read.parquet(f"{root}/person_contact.parquet"),
        spark.read.parquet(f"{root}/site_master.parquet"),
    )


def usage_stream_activity_daily_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Keep daily login and vitals counts per site current from the usage stream."""
    return usage_stream_activity_daily(_wh(spark, "usage_daily"), table_stream(spark, source_root, "usage_event"))


def signin_stream_running_totals_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Keep per-person sign-in totals as keyed streaming state."""
    return signin_stream_running_totals(_wh(spark, "signin_totals"), table_stream(spark, source_root, "sign_in"))


def signin_stream_windowed_watermark_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Final hourly sign-in counts per site, emitted once the watermark passes."""
    root = source_root.rstrip("/")
    return signin_stream_windowed_watermark(
        _wh(spark, "signin_hourly"), table_stream(spark, source_root, "sign_in"), spark.read.parquet(f"{root}/site_master.parquet")
    )

