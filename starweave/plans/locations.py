"""Locations: system A sites, system B facilities, golden locations and site data quality.

A site's stitched id is its own normalized code. A facility takes the
system A site code its cross-reference names when that site is in the
current site dimension, and otherwise ``provider.location_no``. The golden
location table takes every A site whole and adds only those facilities
that did not link to an A site.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions import blank_to_null, compose_key, decode, is_blank, norm_key, parse_int, plausible, ts_literal
from starweave.operators.identity import left_lookup
from starweave.plans.catalog import conform, spec
from starweave.sinks.warehouse import Warehouse, publish, run_load
from starweave.sources.tables import Sources

AS_OF = "2026-12-31 23:59:59"
EARLIEST_PLAUSIBLE = "1985-01-01 00:00:00"
# Profit status codes of system A sites and their labels; anything else is 'Unknown'.
PROFIT_STATUS = {"A": "Active", "B": "Hold", "C": "Closed"}
UNKNOWN_PROFIT = "Unknown"
MISSING_CLASS = "{N/A}"  # placeholder for a missing price class


def build_dim_location_a(site_master: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Current system A sites with a non-blank code, decoded and cleaned."""
    loc = norm_key("location")
    out = site_master.filter(F.col("is_current") & (loc != F.lit(""))).select(
        loc.alias("location"),
        loc.alias("stitched_id"),
        "name",
        "address",
        "phone",
        decode("profit_code", PROFIT_STATUS, UNKNOWN_PROFIT).alias("profit_status"),
        "corp_price_class",
        F.coalesce("corp_base_class", F.lit(MISSING_CLASS)).alias("corp_base_class"),
        norm_key("group_contract").alias("group_contract"),
        F.coalesce("group_price_class", F.lit(MISSING_CLASS)).alias("group_price_class"),
        F.coalesce("group_base_class", F.lit(MISSING_CLASS)).alias("group_base_class"),
        "capacity",
        plausible("created", EARLIEST_PLAUSIBLE, as_of).alias("created"),
        "unit_id",
    )
    return conform(out, "dim_location_a")


def build_dim_location_b(facility: DataFrame, dim_location_a: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """System B facilities with cleaned codes and an id validated against A's site dimension."""
    f = facility.select(
        "facility_key",
        norm_key("provider").alias("provider"),
        norm_key("location_no").alias("location_no"),
        blank_to_null(norm_key("xref")).alias("xref"),
        "name",
        "address",
        parse_int("level").alias("level"),
        "capacity",
        plausible("created", EARLIEST_PLAUSIBLE, as_of).alias("created"),
    )
    sites = dim_location_a.select(F.col("location").alias("_site")).distinct()
    linked = left_lookup(f, sites, F.col("xref"), "_site", F.concat(F.lit("\u0000"), F.col("facility_key").cast("string")))
    out = linked.withColumn(
        "stitched_id",
        F.when(F.col("_site").isNotNull(), F.col("xref")).otherwise(compose_key("provider", "location_no", sep=".")),
    )
    return conform(out, "dim_location_b")


def build_dim_location(dim_location_a: DataFrame, dim_location_b: DataFrame) -> DataFrame:
    """All A sites plus the B facilities whose cross-reference is NULL or dangling; no de-duplication."""
    a = dim_location_a.select("stitched_id", "name", "address", "phone", F.lit("A").alias("source_system"))
    sites = dim_location_a.select(F.col("location").alias("xref")).distinct()
    b = dim_location_b.filter(F.col("xref").isNull()).unionByName(
        dim_location_b.filter(F.col("xref").isNotNull()).join(sites, "xref", "left_anti")
    )
    b = b.select("stitched_id", "name", "address", F.lit(None).cast("string").alias("phone"), F.lit("B").alias("source_system"))
    return conform(a.unionByName(b), "dim_location")


def location_stitch_coverage(facility: DataFrame, dim_location_a: DataFrame) -> DataFrame:
    """Facilities by cross-reference state ('linked', 'dangling', 'none') with distinct stitched ids."""
    x = norm_key("xref")
    f = facility.select(
        "facility_key",
        F.when(is_blank("xref"), F.lit(None)).otherwise(x).alias("_x"),
        compose_key(norm_key("provider"), norm_key("location_no"), sep=".").alias("_own"),
    )
    sites = dim_location_a.select(F.col("location").alias("_site")).distinct()
    j = left_lookup(f, sites, F.col("_x"), "_site", F.concat(F.lit("\u0000"), F.col("facility_key").cast("string")))
    state = F.when(F.col("_x").isNull(), F.lit("none")).when(F.col("_site").isNotNull(), F.lit("linked")).otherwise(F.lit("dangling"))
    sid = F.when(F.col("_site").isNotNull(), F.col("_x")).otherwise(F.col("_own"))
    return j.groupBy(state.alias("xref_state")).agg(
        F.count(F.lit(1)).alias("facilities"), F.countDistinct(sid).alias("stitched_ids")
    )


def site_quality_report(site_master: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """How many site-master rows have each problem the site dimension repairs or drops.

    One pass computes all five counts; the result always has five rows.
    """
    created = F.col("created")
    counts = site_master.agg(
        F.count_if(F.rtrim("location") == F.lit("")).alias("blank_code"),
        F.count_if(~F.col("is_current")).alias("not_current"),
        F.count_if(~F.coalesce(F.col("profit_code").isin(list(PROFIT_STATUS)), F.lit(False))).alias("unknown_profit"),
        F.count_if(created.isNotNull() & ((created < ts_literal(EARLIEST_PLAUSIBLE)) | (created > ts_literal(as_of)))).alias(
            "implausible_created"
        ),
        F.count_if(created.isNull()).alias("missing_created"),
    )
    issues = ["blank_code", "not_current", "unknown_profit", "implausible_created", "missing_created"]
    return counts.select(
        F.inline(F.array(*[F.struct(F.lit(i).alias("issue"), F.col(i).cast("bigint").alias("rows")) for i in issues]))
    )


# ---- jobs ----------------------------------------------------------------


def publish_locations(wh: Warehouse, src: Sources, as_of: str = AS_OF, raise_errors: bool = True) -> dict[str, object]:
    """Load dim_location_a, then dim_location_b against the published A table, then dim_location."""
    res = {}
    res["dim_location_a"] = run_load(wh, spec("dim_location_a"), lambda: build_dim_location_a(src.site_master, as_of), raise_errors=raise_errors)
    res["dim_location_b"] = run_load(
        wh, spec("dim_location_b"), lambda: build_dim_location_b(src.facility, wh.read("dim_location_a"), as_of), raise_errors=raise_errors
    )
    res["dim_location"] = run_load(
        wh, spec("dim_location"), lambda: build_dim_location(wh.read("dim_location_a"), wh.read("dim_location_b")), raise_errors=raise_errors
    )
    return res


def dim_location_a_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Publish system A's current sites with decoded status, placeholders and plausible dates."""
    wh = Warehouse.fresh(spark, "dim_location_a")
    return publish(wh, spec("dim_location_a"), lambda: build_dim_location_a(Sources(spark, source_root).site_master))


def dim_location_b_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Publish dim_location_a, then dim_location_b validated against the published A table."""
    src = Sources(spark, source_root)
    wh = Warehouse.fresh(spark, "dim_location_b")
    run_load(wh, spec("dim_location_a"), lambda: build_dim_location_a(src.site_master))
    return publish(wh, spec("dim_location_b"), lambda: build_dim_location_b(src.facility, wh.read("dim_location_a")))


def dim_location_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Publish the golden locations; when the key gate rejects them, return the rejected rows unpublished."""
    src = Sources(spark, source_root)
    wh = Warehouse.fresh(spark, "dim_location")
    res = publish_locations(wh, src, raise_errors=False)
    if res["dim_location"].status == "Success":
        return wh.read("dim_location")
    return build_dim_location(wh.read("dim_location_a"), wh.read("dim_location_b"))


def upsert_dim_location_a(wh: Warehouse, site_master: DataFrame, as_of: str = AS_OF):
    """Reload the site dimension in upsert mode: matched sites are replaced whole, retired ones stay."""
    return run_load(wh, spec("dim_location_a"), lambda: build_dim_location_a(site_master, as_of), mode="upsert")


def location_stitch_coverage_job(spark: SparkSession, source_root: str) -> DataFrame:
    """System B facilities counted by the state of their cross-reference to system A."""
    src = Sources(spark, source_root)
    return location_stitch_coverage(src.facility, build_dim_location_a(src.site_master))


def site_quality_report_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Counts of the site-master problems that the site dimension repairs or drops."""
    return site_quality_report(Sources(spark, source_root).site_master)
