"""Analytic rollups over the published facts and dimensions.

Every report is a grouping over a fact, usually after an equi-join to a
dimension; all aggregates are declarative so Spark combines them on the map
side before the shuffle. Money is summed exactly as DECIMAL(38,4).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starweave.functions import month_start, norm_key
from starweave.operators.lookups import chained_lookup, code_lookup
from starweave.plans.activity import build_fact_activity_daily, build_fact_login_daily
from starweave.plans.calendar import build_dim_calendar
from starweave.plans.contacts import build_dim_contact_a, build_dim_contact_b
from starweave.plans.locations import build_dim_location_a, build_dim_location_b
from starweave.plans.orders import build_dim_business_line, build_dim_channel, contract_prices, fact_purchase_line_from, fact_sales_line_from
from starweave.sinks.warehouse import Warehouse
from starweave.sources.tables import Sources

MONEY = "decimal(38,4)"
TOP_PRODUCTS = 5
UNKNOWN_SITE = "{N/A}"  # home site of buyers who have none in the site dimension
PLAN_FIRST_YEAR = 2018
PLAN_LAST_YEAR = 2026
LATE_AFTER_SECONDS = 2 * 24 * 3600
HEAVY_SITE_SHARE = 0.01
QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000  # rank error at most 1/accuracy of the group size
DISTINCT_SKETCH_LG_ENTRIES = 14  # theta sketch: exact up to 16,384 distinct values, about 0.8% error beyond


def _money_sum(c: F.Column) -> F.Column:
    return F.sum(c).cast(MONEY)


def _money_sum_or_zero(c: F.Column) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


# ---- sales ------------------------------------------------------------------------


def location_sales_monthly(facts: DataFrame) -> DataFrame:
    return facts.groupBy("location", month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        _money_sum(F.col("amount")).alias("amount_sum"),
        F.count_if("contracted").alias("contracted_lines"),
    )


def contracted_share_monthly(facts: DataFrame) -> DataFrame:
    g = facts.groupBy("business_line_key", month_start("order_date").alias("month")).agg(
        _money_sum(F.col("amount")).alias("total_amount"),
        _money_sum_or_zero(F.when(F.col("contracted"), F.col("amount"))).alias("contracted_amount"),
    )
    share = F.when(F.col("total_amount") != 0, F.col("contracted_amount").cast("double") / F.col("total_amount").cast("double"))
    return g.withColumn("share", share)


SITE_STATUSES = {"A": "Active", "B": "Hold", "C": "Closed"}


def code_labels(dim_channel: DataFrame, dim_business_line: DataFrame) -> DataFrame:
    """One table of labels for the codes of several kinds: ``code_type``, ``code`` and ``label``."""
    sites = dim_channel.sparkSession.createDataFrame([("SITE", *pair) for pair in SITE_STATUSES.items()], "code_type string, code string, label string")
    channels = dim_channel.select(F.lit("CHANNEL").alias("code_type"), F.col("channel").alias("code"), F.col("channel_name").alias("label"))
    lines = dim_business_line.select(
        F.lit("BUSINESS_LINE").alias("code_type"), F.col("business_line_key").cast("string").alias("code"), F.col("business_line_name").alias("label")
    )
    return sites.unionByName(channels).unionByName(lines).distinct()


def site_status_sales_yearly(facts: DataFrame, site_master: DataFrame, labels: DataFrame) -> DataFrame:
    """Sales per year, site status, channel and business line, all three decoded through ``labels``; codes without one are 'Unknown'.

    The lines are summed by their codes first, so the lookups see one row per
    combination of codes, not one per line.
    """
    sums = facts.groupBy(F.year("order_date").alias("year"), "location", "channel", F.col("business_line_key").cast("string").alias("line")).agg(
        F.count(F.lit(1)).alias("n"), _money_sum_or_zero(F.col("amount")).alias("amount")
    )
    sites = site_master.filter("is_current").groupBy(norm_key("location").alias("location")).agg(F.min(F.struct("location", "profit_code")).alias("site"))
    rows = sums.join(sites, "location", "left").withColumn("status", F.col("site.profit_code"))
    for code, kind, out in (("status", "SITE", "site_status"), ("channel", "CHANNEL", "channel_label"), ("line", "BUSINESS_LINE", "business_line_name")):
        rows = code_lookup(rows, labels, code, "code_type", kind, "code", "label", out, default="Unknown", exact=True)
    return rows.groupBy("year", "site_status", F.col("channel_label").alias("channel_name"), "business_line_name").agg(
        F.sum("n").alias("lines"), _money_sum(F.col("amount")).alias("amount_sum")
    )


def contract_coverage_by_contract(facts: DataFrame) -> DataFrame:
    return (
        facts.filter(F.col("contract").isNotNull())
        .groupBy("contract")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if("contracted").alias("contracted_lines"),
            _money_sum_or_zero(F.when(F.col("contracted"), F.col("amount"))).alias("contracted_amount"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
        )
    )


def contract_overcharge_yearly(priced: DataFrame) -> DataFrame:
    """Contracted lines billed above their ``contract_price``, and by how much, per contract and year."""
    over = F.col("unit_price") > F.col("contract_price")
    excess = F.col("qty") * (F.col("unit_price") - F.col("contract_price"))
    return priced.groupBy("contract", F.year("order_date").alias("year")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(over).alias("overcharged_lines"),
        F.coalesce(F.sum(F.when(over, excess)), F.lit(0)).cast("decimal(38,8)").alias("overcharge"),
    )


def home_site_sales_yearly(facts: DataFrame, dim_contact_a: DataFrame, dim_location_a: DataFrame) -> DataFrame:
    """Sales per buyer's home site, ship-to site and year, both sites decoded from the site dimension.

    Lines are summed per buyer, site and year first, so the look-ups see no
    more rows than that, however many lines a busy site has.
    """
    sums = facts.groupBy("contact_key", "location", F.year("order_date").alias("year")).agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("amount").alias("_amount")
    )
    homes = dim_location_a.select("location", F.col("location").alias("home_location"), F.col("name").alias("home_name"))
    decoded = chained_lookup(
        sums,
        [
            (dim_contact_a, "contact_key", "contact_key", ["base_location"]),
            (homes, "base_location", "location", ["home_location", "home_name"]),
            (dim_location_a, "location", "location", ["name"]),
        ],
    )
    known = F.col("home_location").isNotNull()
    return decoded.groupBy(
        F.coalesce("home_location", F.lit(UNKNOWN_SITE)).alias("home_location"),
        F.when(known, F.col("home_name")).otherwise(F.lit(UNKNOWN_SITE)).alias("home_name"),
        "location",
        "name",
        "year",
    ).agg(F.sum("_lines").alias("lines"), _money_sum_or_zero(F.col("_amount")).alias("amount_sum"))


def stitched_location_scorecard_yearly(
    sales: DataFrame, purchases: DataFrame, login_daily: DataFrame, activity_daily: DataFrame, dim_location_b: DataFrame
) -> DataFrame:
    """Sales, member purchases, sign-ins and app use of each stitched location per year.

    Each fact is summed per site and year before the four meet, so only these sums are shuffled together.
    """

    def yearly(fact: DataFrame, site: str, day: str, **sums: F.Column) -> DataFrame:
        return fact.groupBy(F.col(site).alias("stitched_id"), F.year(day).alias("year")).agg(*(F.sum(c).alias(n) for n, c in sums.items()))

    bought = yearly(purchases, "facility_key", "order_date", purchase_amount=F.when(~F.col("cancelled"), F.col("amount")))
    bought = bought.withColumnRenamed("stitched_id", "facility_key").join(dim_location_b.select("facility_key", "stitched_id"), "facility_key", "left")
    parts = [
        yearly(sales, "location", "order_date", sales_amount=F.col("amount")),
        bought.drop("facility_key"),
        yearly(login_daily, "location", "day", sign_ins=F.col("logins")),
        yearly(activity_daily, "location", "day", app_logins=F.col("logins"), vitals=F.col("vitals")),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.groupBy("stitched_id", "year").agg(
        *(_money_sum_or_zero(F.col(c)).alias(c) for c in ("sales_amount", "purchase_amount")),
        *(F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("sign_ins", "app_logins", "vitals")),
    )


def channel_gap_report(facts: DataFrame, dim_channel: DataFrame) -> DataFrame:
    """Fact channels with no channel-dimension row, with their line count and amount."""
    gaps = facts.join(dim_channel.select("channel").distinct(), "channel", "left_anti")
    return gaps.groupBy("channel").agg(F.count(F.lit(1)).alias("lines"), _money_sum(F.col("amount")).alias("amount_sum"))


def top_products_by_location(facts: DataFrame, n: int = TOP_PRODUCTS) -> DataFrame:
    """The ``n`` products with the highest amount per site; ties go to the smaller product key.

    Amounts are first summed per (site, product), so the ranking window sees
    at most one row per product of a site; ``rank <= n`` on ``row_number`` is
    planned as a per-group limit that also runs before the shuffle.
    """
    sums = (
        facts.groupBy("location", "product_key")
        .agg(_money_sum(F.col("amount")).alias("amount_sum"))
        .filter(F.col("amount_sum").isNotNull())
    )
    w = Window.partitionBy("location").orderBy(F.col("amount_sum").desc(), F.col("product_key").asc())
    ranked = sums.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= n).select("location", F.col("rank").cast("int").alias("rank"), "product_key", "amount_sum")


def business_day_sales_monthly(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Monthly sales against the number of business days in the month.

    Facts are summed per order date first, so the join has a row per day on either side.
    """
    daily = facts.filter(F.col("amount").isNotNull()).groupBy(F.col("order_date").alias("day")).agg(F.sum("amount").alias("_amt"))
    cal = calendar.select("day", "month_start", "is_business_day")
    j = cal.join(daily, "day", "left")
    biz = F.col("is_business_day") == F.lit("Y")
    g = j.groupBy(F.col("month_start").alias("month")).agg(
        F.count_if(biz).cast("int").alias("business_days"),
        _money_sum_or_zero(F.col("_amt")).alias("amount_sum"),
        _money_sum_or_zero(F.when(biz, F.col("_amt"))).alias("business_day_amount"),
    )
    return g.withColumn("per_business_day", F.col("business_day_amount").cast("double") / F.nullif("business_days", F.lit(0)))


def late_arrival_report(sales_line: DataFrame, late_after_s: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per load date: distinct rows loaded, rows loaded more than ``late_after_s`` after the order, largest lag.

    Rows equal in (line_id, loaded_at) are copies, so that pair identifies a
    distinct row.
    """
    rows = sales_line.select("line_id", "loaded_at", "ordered_at").dropDuplicates(["line_id", "loaded_at"])
    micros = F.timestamp_diff("MICROSECOND", F.col("ordered_at"), F.col("loaded_at"))
    lag = F.floor(micros / F.lit(1_000_000)).cast("bigint")
    return (
        rows.withColumn("_lag", lag)
        .groupBy(F.to_date("loaded_at").alias("load_date"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_lag") > late_after_s).alias("late_rows"),
            F.max("_lag").alias("max_lag_seconds"),
        )
    )


def approx_amount_quantiles_by_business_line(facts: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of line amounts per business line, within 1/10000 in rank."""
    q = F.percentile_approx("amount", list(QUANTILES), QUANTILE_ACCURACY)
    g = facts.filter(F.col("amount").isNotNull()).groupBy("business_line_key").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
    return g.select(
        "business_line_key",
        "lines",
        *[F.col("_q")[i].cast("decimal(18,4)").alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )


# ---- purchases --------------------------------------------------------------------


def supplier_purchase_monthly(facts: DataFrame) -> DataFrame:
    group = F.coalesce("parent_supplier_code", "supplier_code")
    return facts.groupBy(group.alias("supplier_group"), month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("cancelled").alias("cancelled_lines"),
        _money_sum_or_zero(F.when(~F.col("cancelled"), F.col("amount"))).alias("live_amount"),
    )


def stitched_location_purchases_yearly(facts: DataFrame, dim_location_b: DataFrame) -> DataFrame:
    ids = dim_location_b.select("facility_key", "stitched_id")
    j = facts.join(ids, "facility_key")
    return j.groupBy("stitched_id", F.year("order_date").alias("year")).agg(
        F.count_if(~F.col("cancelled")).alias("lines"),
        _money_sum_or_zero(F.when(~F.col("cancelled"), F.col("amount"))).alias("live_amount"),
        F.countDistinct("facility_key").alias("facilities"),
    )


def stitched_contact_purchases_yearly(facts: DataFrame, dim_contact_b: DataFrame) -> DataFrame:
    ids = dim_contact_b.select("contact_no", "stitched_id")
    j = facts.join(ids, "contact_no")
    return j.groupBy("stitched_id", F.year("order_date").alias("year")).agg(
        F.count_if(~F.col("cancelled")).alias("live_lines"),
        _money_sum_or_zero(F.when(~F.col("cancelled"), F.col("amount"))).alias("live_amount"),
        F.count_if("cancelled").alias("cancelled_lines"),
        F.countDistinct("facility_key").alias("facilities"),
    )


# ---- engagement ---------------------------------------------------------------------


def contact_login_monthly(login_daily: DataFrame, dim_contact_a: DataFrame) -> DataFrame:
    ids = dim_contact_a.select("contact_key", "stitched_id")
    j = login_daily.join(ids, "contact_key")
    return j.groupBy("stitched_id", month_start("day").alias("month")).agg(
        F.sum("logins").cast("bigint").alias("logins"),
        F.countDistinct("day").alias("active_days"),
        F.countDistinct("location").alias("locations"),
    )


def location_engagement_daily(login_daily: DataFrame, activity_daily: DataFrame) -> DataFrame:
    s = login_daily.groupBy("location", "day").agg(F.sum("logins").alias("_s"))
    a = activity_daily.select("location", "day", F.col("logins").alias("_a"), F.col("vitals").alias("_v"))
    j = s.join(a, ["location", "day"], "full")
    return j.select(
        "location",
        "day",
        F.coalesce("_s", F.lit(0)).cast("bigint").alias("sign_ins"),
        F.coalesce("_a", F.lit(0)).cast("bigint").alias("app_logins"),
        F.coalesce("_v", F.lit(0)).cast("bigint").alias("vitals"),
    )


def approx_distinct_signin_persons_monthly(sign_in: DataFrame, site_master: DataFrame) -> DataFrame:
    """Distinct persons signing in per site and month, from mergeable theta sketches.

    A theta sketch is exact while a group holds fewer distinct values than
    its nominal size and approximate beyond, and sketches merge across
    partitions, so repeats and a busy site cost nothing extra.
    """
    s = sign_in.filter(F.col("person_id").isNotNull()).select("person_id", "unit_id", "at")
    sites = site_master.select(F.col("unit_id").alias("_uid"), norm_key("location").alias("location"))
    j = s.join(sites, s["unit_id"] == sites["_uid"])
    g = j.groupBy("location", month_start("at").alias("month")).agg(
        F.theta_sketch_agg("person_id", DISTINCT_SKETCH_LG_ENTRIES).alias("_sk")
    )
    return g.select("location", "month", F.theta_sketch_estimate("_sk").cast("double").alias("persons_estimate"))


def approx_heavy_sites(usage_event: DataFrame, share: float = HEAVY_SITE_SHARE) -> DataFrame:
    """Sites carrying at least ``share`` of all (distinct, site-known) usage events.

    Counting per site is a map-side combined aggregation, one partial row
    per site and partition, so the counts here are exact at the cost of a
    sketch; the total is a scalar subquery over the per-site counts.
    """
    # Copies of a usage id are identical, so the NULL-site test can run first and reach the scan.
    events = usage_event.filter(F.col("location").isNotNull()).dropDuplicates(["usage_id"])
    per_site = events.groupBy(norm_key("location").alias("location")).agg(F.count(F.lit(1)).alias("_n"))
    total = per_site.select(F.sum("_n")).scalar()
    return per_site.filter(F.col("_n") >= F.lit(share) * total).select(
        "location", F.col("_n").cast("double").alias("events_estimate")
    )


# ---- jobs -----------------------------------------------------------------------------


def _facts(spark: SparkSession, root: str) -> DataFrame:
    return fact_sales_line_from(Sources(spark, root))


def location_sales_monthly_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Sales lines, amounts and contracted lines per site and month."""
    return location_sales_monthly(_facts(spark, source_root))


def contracted_share_monthly_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Share of the sales amount on contract per business line and month."""
    return contracted_share_monthly(_facts(spark, source_root))


def site_status_sales_yearly_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Publish the shared code table and show, through it, what is shipped to sites on hold or closed."""
    src, wh = Sources(spark, source_root), Warehouse.fresh(spark, "site_status")
    wh.write_version("code_label", code_labels(build_dim_channel(src.sales_line), build_dim_business_line(src.sales_line)), keys=())
    return site_status_sales_yearly(fact_sales_line_from(src), src.site_master, wh.read("code_label"))


def contract_coverage_by_contract_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Lines, contracted lines and contracted amounts per customer contract."""
    return contract_coverage_by_contract(_facts(spark, source_root))


def contract_overcharge_yearly_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Contracts billed above their agreed price, per year."""
    src = Sources(spark, source_root)
    return contract_overcharge_yearly(contract_prices(fact_sales_line_from(src), src))


def home_site_sales_yearly_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Which sites buy for other sites: yearly sales by the buyer's home site and the ship-to site."""
    src = Sources(spark, source_root)
    return home_site_sales_yearly(fact_sales_line_from(src), build_dim_contact_a(src.person_contact), build_dim_location_a(src.site_master))


def stitched_location_scorecard_yearly_job(spark: SparkSession, source_root: str) -> DataFrame:
    """All that happens at each stitched location side by side, per year and across the three systems."""
    src = Sources(spark, source_root)
    return stitched_location_scorecard_yearly(
        fact_sales_line_from(src),
        fact_purchase_line_from(src),
        build_fact_login_daily(src.sign_in, src.person_contact, src.site_master),
        build_fact_activity_daily(src.usage_event),
        build_dim_location_b(src.facility, build_dim_location_a(src.site_master)),
    )


def channel_gap_report_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Fact channels that have no channel-dimension row."""
    src = Sources(spark, source_root)
    return channel_gap_report(fact_sales_line_from(src), build_dim_channel(src.sales_line))


def top_products_by_location_job(spark: SparkSession, source_root: str) -> DataFrame:
    """The five products with the highest amount at each site."""
    return top_products_by_location(_facts(spark, source_root))


def business_day_sales_monthly_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Monthly sales against business days, for planning."""
    calendar = build_dim_calendar(spark, PLAN_FIRST_YEAR, PLAN_LAST_YEAR, holiday_calendar=Sources(spark, source_root).holiday_calendar)
    return business_day_sales_monthly(_facts(spark, source_root), calendar)


def late_arrival_report_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Rows loaded per day and how many arrived more than two days after the order."""
    return late_arrival_report(Sources(spark, source_root).sales_line)


def approx_amount_quantiles_by_business_line_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile line amounts per business line."""
    return approx_amount_quantiles_by_business_line(_facts(spark, source_root))


def supplier_purchase_monthly_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Purchase lines and live spend per supplier group and month."""
    return supplier_purchase_monthly(fact_purchase_line_from(Sources(spark, source_root)))


def stitched_location_purchases_yearly_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Live purchase spend per stitched location and year."""
    src = Sources(spark, source_root)
    dim_b = build_dim_location_b(src.facility, build_dim_location_a(src.site_master))
    return stitched_location_purchases_yearly(fact_purchase_line_from(src), dim_b)


def stitched_contact_purchases_yearly_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Live purchase spend per stitched contact and year."""
    src = Sources(spark, source_root)
    dim_b = build_dim_contact_b(src.member_contact, src.master_person, build_dim_contact_a(src.person_contact))
    return stitched_contact_purchases_yearly(fact_purchase_line_from(src), dim_b)


def contact_login_monthly_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Sign-ins rolled up to stitched contacts per month."""
    src = Sources(spark, source_root)
    facts = build_fact_login_daily(src.sign_in, src.person_contact, src.site_master)
    return contact_login_monthly(facts, build_dim_contact_a(src.person_contact))


def location_engagement_daily_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Sign-ins and app activity per site and day in one table."""
    src = Sources(spark, source_root)
    return location_engagement_daily(
        build_fact_login_daily(src.sign_in, src.person_contact, src.site_master), build_fact_activity_daily(src.usage_event)
    )


def approx_distinct_signin_persons_monthly_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Estimated distinct people signing in per site and month."""
    src = Sources(spark, source_root)
    return approx_distinct_signin_persons_monthly(src.sign_in, src.site_master)


def approx_heavy_sites_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Sites that carry at least one percent of all usage events."""
    return approx_heavy_sites(Sources(spark, source_root).usage_event)
