"""Orders: channel, business-line and product dimensions, sales and purchase line facts.

Sales lines are re-sent with later load times, so every fact first
collapses each line to its current version (latest ``loaded_at``) with a
partially aggregated max, then applies the row filters, then checks the
references. The "on contract when ordered" flag is an existence join against
the contract paths valid at the order time, so it never multiplies lines
and the lines are read only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions import date_literal, norm_key, retention_start, suffix, ts_literal
from starweave.operators.identity import left_lookup
from starweave.operators.versions import latest_version
from starweave.plans.catalog import conform, spec
from starweave.sinks.warehouse import LoadResult, Warehouse, publish, run_load
from starweave.sources.tables import Sources

AS_OF_YEAR = 2026
RETENTION_YEARS = 7
# Channel codes left out of the sales fact, and the one more code the channel dimension leaves out.
FACT_EXCLUDED_CHANNELS = ("A", "C", "M")
DIM_EXCLUDED_CHANNELS = ("A", "C", "M", "O")
EXCLUDED_BUSINESS_UNIT = 4
INACTIVE_STATUS = "I"
NO_CREDIT = "N"
# Account-rep codes that do not make a contract path valid (besides NULL).
EXCLUDED_REPS = ("", "TRA")
SHORT_NO_LENGTH = 5
# Purchase line and order statuses that make a purchase line live.
LIVE_LINE_STATUSES = ("O", "I")
LIVE_ORDER_STATUSES = ("F", "O", "P")

_SALES_COLUMNS = [
    "line_id", "order_date", "ordered_at", "loaded_at", "status", "credit_flag", "channel", "business_unit",
    "business_line_key", "location", "contact_key", "product_key", "order_no", "contract", "qty", "unit_price",
    "amount", "raw_qty", "raw_price", "uom",
]


# ---- dimensions ------------------------------------------------------------


def build_dim_channel(sales_line: DataFrame, excluded: tuple[str, ...] = DIM_EXCLUDED_CHANNELS) -> DataFrame:
    """Distinct channel hierarchy on sales lines, without NULL and excluded codes."""
    ch = norm_key("channel")
    out = (
        sales_line.filter(ch.isNotNull() & ~ch.isin(list(excluded)))
        .select(ch.alias("channel"), "channel_name", "channel_group", "channel_subgroup")
        .distinct()
    )
    return conform(out, "dim_channel")


def build_dim_business_line(sales_line: DataFrame) -> DataFrame:
    """Distinct business lines with their line group, as carried on sales lines."""
    out = sales_line.select(
        "business_line_key", "business_line_code", "business_line_name", "line_group_code", "line_group_name"
    ).distinct()
    return conform(out, "dim_business_line")


def build_dim_product(product_catalog: DataFrame) -> DataFrame:
    """Three-tier product hierarchy with normalized sub-group and supplier codes."""
    out = product_catalog.select(
        "product_key",
        "catalog_no",
        "segment",
        "program",
        norm_key("subgroup_code").alias("subgroup_code"),
        norm_key("supplier_code").alias("supplier_code"),
        "description",
    )
    return conform(out, "dim_product")


# ---- sales lines -------------------------------------------------------------


def current_sales_lines(sales_line: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each line's row with the latest ``loaded_at`` (re-sent and repeated rows collapse)."""
    cols = columns or _SALES_COLUMNS
    return latest_version(sales_line.select(*cols), ["line_id"], "loaded_at")


def live_sales_filter(as_of_year: int = AS_OF_YEAR, years: int = RETENTION_YEARS) -> F.Column:
    """Row filters of the sales fact; a NULL in any tested column drops the line."""
    return (
        (F.col("status") != F.lit(INACTIVE_STATUS))
        & (F.col("credit_flag") == F.lit(NO_CREDIT))
        & ~norm_key("channel").isin(list(FACT_EXCLUDED_CHANNELS))
        & (F.col("business_unit") != F.lit(EXCLUDED_BUSINESS_UNIT))
        & (F.col("order_date") > date_literal(retention_start(as_of_year, years)))
    )


def _valid_contracts(contract_category: DataFrame) -> DataFrame:
    """Contract history with a representative that is not NULL, blank or excluded, and a category purpose."""
    return contract_category.filter(
        norm_key("rep").isNotNull() & ~norm_key("rep").isin(list(EXCLUDED_REPS)) & F.col("purpose").isNotNull()
    ).select(
        norm_key("contract").alias("path_contract"),
        "category_id",
        F.col("valid_from").alias("contract_valid_from"),
        F.col("valid_to").alias("contract_valid_to"),
    )


def _priced_products(category_product: DataFrame) -> DataFrame:
    """Category-to-product history with a net price."""
    return category_product.filter(F.col("net_price").isNotNull()).select(
        "category_id",
        "short_no",
        "net_price",
        F.col("valid_from").alias("product_valid_from"),
        F.col("valid_to").alias("product_valid_to"),
    )


def contract_prices(facts: DataFrame, src: Sources) -> DataFrame:
    """Contracted ``facts`` with ``contract_price``, the lowest net price on the paths valid at their order time."""
    lines = _with_short_no(facts.filter("contracted"), src.product_catalog).withColumn("_contract", F.col("contract"))
    return line_contract_paths(lines, src.contract_category, src.category_product).groupBy(*facts.columns).agg(F.min("net_price").alias("contract_price"))


def line_contract_paths(lines: DataFrame, contract_category: DataFrame, category_product: DataFrame) -> DataFrame:
    """Lines with each contract-category-product path that covers them at their order time.

    ``lines`` has ``line_id``, ``ordered_at``, ``_contract`` and ``_short``. A line
    first meets the rows of its own contract that are valid then, and those
    meet the product history on category and short number. So rows grow with
    the lines; the histories are never joined with each other.
    """
    t = F.col("ordered_at")
    contracts = _valid_contracts(contract_category)
    own = lines.filter(F.col("_contract").isNotNull()).join(contracts, F.col("_contract") == F.col("path_contract")).filter(
        (t >= F.col("contract_valid_from")) & (t < F.col("contract_valid_to"))
    )
    products = _priced_products(category_product).withColumnRenamed("short_no", "_short")
    return own.join(products, ["category_id", "_short"]).filter((t >= F.col("product_valid_from")) & (t < F.col("product_valid_to")))


def _with_short_no(lines: DataFrame, product_catalog: DataFrame) -> DataFrame:
    """Inner join to the catalog: keeps lines whose product exists and adds its short number."""
    products = product_catalog.select(F.col("product_key").alias("_pk"), suffix("catalog_no", SHORT_NO_LENGTH).alias("_short"))
    return lines.join(products, lines["product_key"] == products["_pk"]).drop("_pk")


def _sales_facts(lines: DataFrame, src: Sources, as_of_year: int, version: list[str]) -> DataFrame:
    """Fact rows, with their ``loaded_at``, of those ``lines`` that pass the row filters and have all their references.

    ``version`` names the columns that identify a row of ``lines``.
    """
    live = _with_short_no(lines.filter(live_sales_filter(as_of_year)), src.product_catalog)
    sites = src.site_master.filter("is_current").select(norm_key("location").alias("_loc")).distinct()
    contacts = src.person_contact.filter(F.col("status").isNotNull()).select(norm_key("contact_key").alias("_ck")).distinct()
    live = live.join(sites, norm_key(live["location"]) == sites["_loc"], "left_semi")
    live = live.join(contacts, norm_key(live["contact_key"]) == contacts["_ck"], "left_semi")
    live = live.withColumn("_contract", norm_key("contract"))
    paths = line_contract_paths(live.select(*version, "ordered_at", "_contract", "_short"), src.contract_category, src.category_product)
    facts = live.join(paths.select(*version, F.lit(True).alias("_contracted")).distinct(), version, "left")
    return facts.select(
        "line_id",
        "loaded_at",
        "order_date",
        "ordered_at",
        norm_key("location").alias("location"),
        norm_key("contact_key").alias("contact_key"),
        "business_line_key",
        norm_key("channel").alias("channel"),
        "product_key",
        norm_key("order_no").alias("order_no"),
        F.col("_contract").alias("contract"),
        F.coalesce("qty", "raw_qty").alias("qty"),
        "unit_price",
        F.coalesce("amount", (F.col("raw_qty") * F.col("raw_price")).cast("decimal(18,4)")).alias("amount"),
        "uom",
        F.coalesce("_contracted", F.lit(False)).alias("contracted"),
        F.lit(False).alias("cancelled"),
    )


def fact_sales_line_from(src: Sources, as_of_year: int = AS_OF_YEAR, loaded_before: str | None = None) -> DataFrame:
    """Live sales lines of the retention window with fallback measures and the contract flag.

    ``loaded_before`` gives the fact as it was built from the rows loaded until then.
    """
    sales_line = src.sales_line if loaded_before is None else src.sales_line.filter(F.col("loaded_at") < ts_literal(loaded_before))
    return conform(_sales_facts(current_sales_lines(sales_line), src, as_of_year, ["line_id"]), "fact_sales_line")


def reloaded_sales_facts(src: Sources, since: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Fact rows of the lines loaded at ``since`` or later, as daily batches applied in order would leave them.

    Each load date offers a line's last version of that date. Of those that
    qualify for the fact, the latest one counts; so a line whose newest
    version does not qualify keeps the one before.
    """
    loaded = src.sales_line.select(*_SALES_COLUMNS).filter(F.col("loaded_at") >= ts_literal(since))
    daily = latest_version(loaded.withColumn("load_date", F.to_date("loaded_at")), ["line_id", "load_date"], "loaded_at")
    facts = _sales_facts(daily.drop("load_date"), src, as_of_year, ["line_id", "loaded_at"])
    return conform(latest_version(facts, ["line_id"], "loaded_at"), "fact_sales_line")


def upsert_fact_sales_line(wh: Warehouse, src: Sources, since: str) -> LoadResult:
    """Bring the published sales fact up to date with the lines loaded at ``since`` or later; other rows stay."""
    return run_load(wh, spec("fact_sales_line"), lambda: reloaded_sales_facts(src, since), mode="upsert")


PRICE_LIST_AT = "2025-01-01 00:00:00"


def contract_prices_as_of(
    sales_line: DataFrame, product_catalog: DataFrame, contract_category: DataFrame, category_product: DataFrame, at: str = PRICE_LIST_AT
) -> DataFrame:
    """Contract prices in force at ``at`` for the products that are bought on each contract.

    One row per (contract, category, short number) path with its net price
    and the window in which both histories agree, the same paths the sales
    fact's contract flag tests. What is bought drives the look-up, so the
    list grows with that and not with every product of a category.
    """
    lines = current_sales_lines(sales_line, ["line_id", "loaded_at", "contract", "product_key"])
    bought = _with_short_no(lines, product_catalog).select(norm_key("contract").alias("_contract"), "_short").distinct()
    return line_contract_paths(bought.withColumn("ordered_at", ts_literal(at)), contract_category, category_product).select(
        F.col("path_contract").alias("contract"),
        "category_id",
        F.col("_short").alias("short_no"),
        "net_price",
        F.greatest("contract_valid_from", "product_valid_from").alias("valid_from"),
        F.least("contract_valid_to", "product_valid_to").alias("valid_to"),
    )


def sales_line_contract_matches(
    sales_line: DataFrame, product_catalog: DataFrame, contract_category: DataFrame, category_product: DataFrame
) -> DataFrame:
    """Every valid contract-category-product path at each current line's order time, one row per path."""
    lines = current_sales_lines(sales_line, ["line_id", "ordered_at", "loaded_at", "contract", "product_key"])
    lines = _with_short_no(lines, product_catalog).withColumn("_contract", norm_key("contract"))
    return line_contract_paths(lines, contract_category, category_product).select(
        "line_id", "ordered_at", "category_id", F.col("_short").alias("short_no"), "net_price", "contract_valid_from", "product_valid_from"
    )


def orphan_sales_lines(
    sales_line: DataFrame, product_catalog: DataFrame, site_master: DataFrame, person_contact: DataFrame, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Live lines the star join would drop, with the first missing reference: product, location, contact."""
    needed = ["line_id", "loaded_at", "order_date", "status", "credit_flag", "channel", "business_unit", "location", "contact_key", "product_key"]
    live = current_sales_lines(sales_line, needed).filter(live_sales_filter(as_of_year))
    live = live.select("line_id", norm_key("location").alias("location"), norm_key("contact_key").alias("contact_key"), "product_key")
    spread = F.concat(F.lit("\u0000"), F.col("line_id").cast("string"))
    products = product_catalog.select(F.col("product_key").alias("_pk")).distinct()
    sites = site_master.filter("is_current").select(norm_key("location").alias("_loc")).distinct()
    contacts = person_contact.filter(F.col("status").isNotNull()).select(norm_key("contact_key").alias("_ck")).distinct()
    j = live.join(products, live["product_key"] == products["_pk"], "left")
    j = j.join(sites, j["location"] == sites["_loc"], "left")
    j = left_lookup(j, contacts, F.col("contact_key"), "_ck", spread)
    reason = (
        F.when(F.col("_pk").isNull(), F.lit("product"))
        .when(F.col("_loc").isNull(), F.lit("location"))
        .when(F.col("_ck").isNull(), F.lit("contact"))
    )
    return j.select("line_id", reason.alias("reason"), "location", "contact_key", "product_key").filter(F.col("reason").isNotNull())


# ---- purchase lines ----------------------------------------------------------

PURCHASE_KEY = ["original_order_no", "line_no"]


def current_purchase_lines(purchase_line: DataFrame) -> DataFrame:
    """Each (original_order_no, line_no) at its latest ``changed_at``."""
    return latest_version(purchase_line, PURCHASE_KEY, "changed_at")


def purchase_cancelled() -> F.Column:
    """False only for a live line status on a live order; anything else, NULL included, is cancelled."""
    live = F.coalesce(F.col("line_status").isin(list(LIVE_LINE_STATUSES)), F.lit(False)) & F.coalesce(
        F.col("order_status").isin(list(LIVE_ORDER_STATUSES)), F.lit(False)
    )
    return ~live


def build_fact_purchase_line(
    purchase_line: DataFrame, facility: DataFrame, member_contact: DataFrame, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Purchase lines of the retention window with facility codes and a cancelled flag."""
    cur = current_purchase_lines(purchase_line).filter(
        F.col("order_date") > date_literal(retention_start(as_of_year, RETENTION_YEARS))
    )
    fac = facility.select(
        F.col("facility_key").alias("_fk"), norm_key("provider").alias("provider"), norm_key("location_no").alias("location_no")
    )
    cur = cur.join(fac, cur["facility_key"] == fac["_fk"]).drop("_fk")
    contacts = member_contact.select(F.col("contact_no").alias("_cn"))
    cur = cur.join(contacts, cur["contact_no"] == contacts["_cn"], "left_semi")
    out = cur.select(
        norm_key("original_order_no").alias("original_order_no"),
        "line_no",
        norm_key("order_no").alias("order_no"),
        "order_date",
        "facility_key",
        "provider",
        "location_no",
        "contact_no",
        purchase_cancelled().alias("cancelled"),
        "qty",
        "unit_price",
        "amount",
        norm_key("uom").alias("uom"),
        "supplier_product_no",
        F.when(F.rtrim("description") != F.lit(""), F.col("description")).otherwise(F.col("product_description")).alias("description"),
        norm_key("supplier_code").alias("supplier_code"),
        "supplier_name",
        norm_key("parent_supplier_code").alias("parent_supplier_code"),
        "parent_supplier_name",
    )
    return conform(out, "fact_purchase_line")


def fact_purchase_line_from(src: Sources, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    return build_fact_purchase_line(src.purchase_line, src.facility, src.member_contact, as_of_year)


# ---- jobs --------------------------------------------------------------------


def _publish_one(spark: SparkSession, name: str, build) -> DataFrame:
    return publish(Warehouse.fresh(spark, name), spec(name), build)


def dim_channel_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Publish the order-channel dimension taken from the sales lines."""
    return _publish_one(spark, "dim_channel", lambda: build_dim_channel(Sources(spark, source_root).sales_line))


def dim_business_line_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Publish the business-line dimension taken from the sales lines."""
    return _publish_one(spark, "dim_business_line", lambda: build_dim_business_line(Sources(spark, source_root).sales_line))


def dim_product_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Publish the product dimension with normalized codes."""
    return _publish_one(spark, "dim_product", lambda: build_dim_product(Sources(spark, source_root).product_catalog))


def fact_sales_line_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Publish the live sales lines with fallback measures and the contract flag."""
    return _publish_one(spark, "fact_sales_line", lambda: fact_sales_line_from(Sources(spark, source_root)))


def fact_purchase_line_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Publish the purchase-order lines of the retention window with a cancelled flag."""
    return _publish_one(spark, "fact_purchase_line", lambda: fact_purchase_line_from(Sources(spark, source_root)))


def sales_line_contract_matches_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Every contract path valid at each current sales line's order time."""
    src = Sources(spark, source_root)
    return sales_line_contract_matches(src.sales_line, src.product_catalog, src.contract_category, src.category_product)


def contract_prices_as_of_job(spark: SparkSession, source_root: str) -> DataFrame:
    """The contract prices in force at the configured point in time for what is bought on each contract."""
    src = Sources(spark, source_root)
    return contract_prices_as_of(src.sales_line, src.product_catalog, src.contract_category, src.category_product)


def orphan_sales_lines_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Write the quarantined lines to their own table and read them back."""
    src = Sources(spark, source_root)
    wh = Warehouse.fresh(spark, "orphan_sales_lines")
    wh.write_version(
        "orphan_sales_line",
        orphan_sales_lines(src.sales_line, src.product_catalog, src.site_master, src.person_contact),
        keys=("line_id",),
    )
    return wh.read("orphan_sales_line")
