"""The published star schema: names, keys, declared column types and column descriptions.

Descriptions travel as column metadata on every write, so a full refresh
never loses them, and ``declare_tables`` creates the typed, documented but
empty tables before the first load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.sinks.warehouse import TableSpec, Warehouse

# name -> (key columns, declared columns as "name TYPE", one description per column)
_TABLES: dict[str, tuple[tuple[str, ...], list[tuple[str, str, str]]]] = {
    "dim_calendar": (
        ("day",),
        [
            ("day", "DATE", "Calendar date"),
            ("year", "INT", "Calendar year"),
            ("quarter", "INT", "Quarter of the year, 1 to 4"),
            ("month", "INT", "Month of the year, 1 to 12"),
            ("month_name", "STRING", "Full English month name"),
            ("day_of_month", "INT", "Day of the month"),
            ("day_of_year", "INT", "Day of the year"),
            ("day_of_week", "INT", "Day of the week, Sunday is 1"),
            ("day_name", "STRING", "Full English day name"),
            ("week_of_year", "INT", "Week of the year; weeks start on Sunday and week 1 may be partial"),
            ("month_start", "DATE", "First day of the month"),
            ("quarter_start", "DATE", "First day of the quarter"),
            ("year_start", "DATE", "First day of the year"),
            ("is_weekend", "STRING", "Y on Saturday and Sunday, else N"),
            ("is_holiday", "STRING", "Y on a company holiday, else N"),
            ("is_budget_exception", "STRING", "Y on a day excluded from budget day counts, else N"),
            ("is_business_day", "STRING", "Y for a non-holiday Monday to Friday, else N"),
            ("business_day_of_month", "INT", "Business days in the month on or before this date"),
            ("business_day_of_quarter", "INT", "Business days in the quarter on or before this date"),
            ("business_day_of_year", "INT", "Business days in the year on or before this date"),
            ("is_first_business_day_of_month", "STRING", "Y on the first business day of the month"),
            ("is_last_business_day_of_month", "STRING", "Y on the last business day of the month"),
            ("month_end", "DATE", "Last day of the month"),
            ("is_month_start", "STRING", "Y on the first day of the month, else N"),
            ("is_month_end", "STRING", "Y on the last day of the month, else N"),
            ("first_business_day", "DATE", "First business day of the month"),
            ("last_business_day", "DATE", "Last business day of the month"),
        ],
    ),
    "dim_contact_a": (
        ("contact_key",),
        [
            ("contact_key", "STRING", "System A contact key, upper-cased without trailing spaces"),
            ("stitched_id", "STRING", "Cross-system contact id: D plus the key reached by following duplicate pointers for at most two hops"),
            ("base_location", "STRING", "Normalized code of the contact's home site"),
            ("first_name", "STRING", "First name as recorded in system A"),
            ("last_name", "STRING", "Last name as recorded in system A"),
            ("job_code", "STRING", "Job code"),
            ("person_id", "BIGINT", "Person id used by app sign-ins"),
            ("status", "STRING", "Current contact status"),
            ("job_bucket", "STRING", "Job grouping"),
            ("created", "TIMESTAMP", "When the contact was created"),
            ("email", "STRING", "Work e-mail address, empty when none"),
        ],
    ),
    "dim_contact_b": (
        ("contact_no",),
        [
            ("contact_no", "BIGINT", "System B contact number"),
            ("provider", "STRING", "Normalized provider code"),
            ("location_no", "STRING", "Normalized location number within the provider"),
            ("xref", "STRING", "Normalized system A contact key this contact refers to; blank stays blank"),
            ("first_name", "STRING", "First name, from the master record when it has one"),
            ("last_name", "STRING", "Last name, from the master record when it has one"),
            ("email", "STRING", "E-mail, from the master record when it has one"),
            ("group_id", "STRING", "M plus the master id, or C plus the contact number"),
            ("stitched_id", "STRING", "Cross-system contact id adopted from system A, else the group id"),
        ],
    ),
    "dim_contact": (
        ("stitched_id",),
        [
            ("stitched_id", "STRING", "Cross-system contact id"),
            ("first_name", "STRING", "Golden first name"),
            ("last_name", "STRING", "Golden last name"),
            ("email", "STRING", "Golden e-mail"),
        ],
    ),
    "dim_location_a": (
        ("location",),
        [
            ("location", "STRING", "System A site code, normalized"),
            ("stitched_id", "STRING", "Cross-system location id; the site code itself"),
            ("name", "STRING", "Site name"),
            ("address", "STRING", "Site address"),
            ("phone", "STRING", "Site phone"),
            ("profit_status", "STRING", "Active, Hold, Closed or Unknown"),
            ("corp_price_class", "STRING", "Corporate price class"),
            ("corp_base_class", "STRING", "Corporate base price class, {N/A} when missing"),
            ("group_contract", "STRING", "Normalized purchasing-group contract code"),
            ("group_price_class", "STRING", "Purchasing-group price class, {N/A} when missing"),
            ("group_base_class", "STRING", "Purchasing-group base price class, {N/A} when missing"),
            ("capacity", "INT", "Number of beds"),
            ("created", "TIMESTAMP", "Creation time when plausible, else NULL"),
            ("unit_id", "BIGINT", "Sign-in unit id of the site"),
        ],
    ),
    "dim_location_b": (
        ("facility_key",),
        [
            ("facility_key", "BIGINT", "System B facility key"),
            ("provider", "STRING", "Normalized provider code"),
            ("location_no", "STRING", "Normalized location number"),
            ("xref", "STRING", "Normalized system A site code, NULL when blank"),
            ("name", "STRING", "Facility name"),
            ("address", "STRING", "Facility address"),
            ("level", "INT", "Care level parsed from text, NULL when not a number"),
            ("capacity", "SMALLINT", "Number of beds"),
            ("created", "TIMESTAMP", "Creation time when plausible, else NULL"),
            ("stitched_id", "STRING", "The system A site code when valid, else provider.location_no"),
        ],
    ),
    "dim_location": (
        ("stitched_id",),
        [
            ("stitched_id", "STRING", "Cross-system location id"),
            ("name", "STRING", "Golden location name"),
            ("address", "STRING", "Golden address"),
            ("phone", "STRING", "Golden phone; system B has none"),
            ("source_system", "STRING", "A or B: the system the golden row comes from"),
        ],
    ),
    "dim_channel": (
        ("channel",),
        [
            ("channel", "STRING", "Normalized order channel code"),
            ("channel_name", "STRING", "Channel name"),
            ("channel_group", "STRING", "Channel group"),
            ("channel_subgroup", "STRING", "Channel sub-group"),
        ],
    ),
    "dim_business_line": (
        ("business_line_key",),
        [
            ("business_line_key", "INT", "Business-line key"),
            ("business_line_code", "STRING", "Business-line code"),
            ("business_line_name", "STRING", "Business-line name"),
            ("line_group_code", "STRING", "Line-group code"),
            ("line_group_name", "STRING", "Line-group name"),
        ],
    ),
    "dim_product": (
        ("product_key",),
        [
            ("product_key", "BIGINT", "Product key"),
            ("catalog_no", "STRING", "Long catalog number; its last five characters are the short number"),
            ("segment", "STRING", "Product segment, top tier"),
            ("program", "STRING", "Product program, middle tier"),
            ("subgroup_code", "STRING", "Normalized product sub-group code, bottom tier"),
            ("supplier_code", "STRING", "Normalized supplier code"),
            ("description", "STRING", "Product description"),
        ],
    ),
    "fact_sales_line": (
        ("line_id",),
        [
            ("line_id", "BIGINT", "Sales line id"),
            ("order_date", "DATE", "Order date"),
            ("ordered_at", "TIMESTAMP", "Order time"),
            ("location", "STRING", "Normalized ship-to site code"),
            ("contact_key", "STRING", "Normalized ordering contact key"),
            ("business_line_key", "INT", "Business-line key"),
            ("channel", "STRING", "Normalized order channel code"),
            ("product_key", "BIGINT", "Product key"),
            ("order_no", "STRING", "Normalized order number"),
            ("contract", "STRING", "Normalized customer contract code"),
            ("qty", "DECIMAL(18,4)", "Quantity, from order entry when the line has none"),
            ("unit_price", "DECIMAL(18,4)", "Unit price"),
            ("amount", "DECIMAL(18,4)", "Amount, else order-entry quantity times price"),
            ("uom", "STRING", "Unit of measure"),
            ("contracted", "BOOLEAN", "True when a valid contract path covered the product at order time"),
            ("cancelled", "BOOLEAN", "Always false: cancelled lines are not loaded"),
        ],
    ),
    "fact_purchase_line": (
        ("original_order_no", "line_no"),
        [
            ("original_order_no", "STRING", "Normalized original order number"),
            ("line_no", "SMALLINT", "Line number"),
            ("order_no", "STRING", "Normalized displayed order number"),
            ("order_date", "DATE", "Order date"),
            ("facility_key", "BIGINT", "Ordering facility"),
            ("provider", "STRING", "Normalized provider code of the facility"),
            ("location_no", "STRING", "Normalized location number of the facility"),
            ("contact_no", "BIGINT", "Ordering contact"),
            ("cancelled", "BOOLEAN", "False only for live lines of live orders"),
            ("qty", "SMALLINT", "Quantity"),
            ("unit_price", "DECIMAL(19,4)", "Unit price"),
            ("amount", "DECIMAL(19,4)", "Amount"),
            ("uom", "STRING", "Normalized unit of measure"),
            ("supplier_product_no", "STRING", "Supplier's product number"),
            ("description", "STRING", "Line description, else the product description"),
            ("supplier_code", "STRING", "Normalized supplier code"),
            ("supplier_name", "STRING", "Supplier name"),
            ("parent_supplier_code", "STRING", "Normalized parent supplier code"),
            ("parent_supplier_name", "STRING", "Parent supplier name"),
        ],
    ),
    "fact_login_daily": (
        ("location", "contact_key", "day"),
        [
            ("location", "STRING", "Normalized site code"),
            ("contact_key", "STRING", "Normalized contact key"),
            ("day", "DATE", "Sign-in date"),
            ("logins", "BIGINT", "Number of sign-ins"),
        ],
    ),
    "fact_activity_daily": (
        ("location", "day"),
        [
            ("location", "STRING", "Normalized site code"),
            ("day", "DATE", "Activity date"),
            ("logins", "BIGINT", "App logins"),
            ("vitals", "BIGINT", "Vitals submissions"),
        ],
    ),
}

PUBLISHED = tuple(_TABLES)


# The facts grow with the business and are kept in parts, so that an upsert costs what its batch touches.
_PARTS = {
    "fact_sales_line": "line_id div 10000000",
    "fact_purchase_line": "substring(original_order_no, 1, 5)",
    "fact_login_daily": "date_format(day, 'yyyy-MM')",
    "fact_activity_daily": "date_format(day, 'yyyy-MM')",
}


def spec(name: str) -> TableSpec:
    keys, cols = _TABLES[name]
    return TableSpec(name, keys, {c: text for c, _, text in cols}, _PARTS.get(name))


_SIMPLE_TYPES = {
    "STRING": T.StringType(),
    "INT": T.IntegerType(),
    "SMALLINT": T.ShortType(),
    "BIGINT": T.LongType(),
    "BOOLEAN": T.BooleanType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampNTZType(),
}


def _type(text: str) -> T.DataType:
    if text.startswith("DECIMAL("):
        p, s = text[len("DECIMAL(") : -1].split(",")
        return T.DecimalType(int(p), int(s))
    return _SIMPLE_TYPES[text]


def declared_schema(name: str) -> T.StructType:
    """Declared columns of a published table. Timestamps carry no time zone, like the extracts."""
    _, cols = _TABLES[name]
    return T.StructType([T.StructField(c, _type(t), True, {"comment": text}) for c, t, text in cols])


def declared_columns() -> list[tuple[str, str, str, str]]:
    """(table, column, type, description) for every published column."""
    return [(t, c, ty, text) for t, (_, cols) in _TABLES.items() for c, ty, text in cols]


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select and cast ``df`` to the declared columns of ``name``, in declared order."""
    schema = declared_schema(name)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def declare_tables(wh: Warehouse, replace: bool = False) -> DataFrame:
    """Create the namespace's published tables, typed and documented, before any load.

    Existing tables are left alone unless ``replace`` is true, in which case
    they are recreated empty. Returns one row per table with its column count
    and whether it was created.
    """
    spark: SparkSession = wh.spark
    rows = []
    for name in PUBLISHED:
        existed = wh.exists(name)
        if existed and not replace:
            rows.append((name, len(wh.read(name).columns), False))
            continue
        schema = declared_schema(name)
        wh.full_refresh(spec(name), spark.createDataFrame([], schema), gate_keys=())
        rows.append((name, len(schema.fields), True))
    return spark.createDataFrame(rows, "table_name STRING, columns INT, created BOOLEAN")


def column_comments(wh: Warehouse, name: str) -> DataFrame:
    """The description stored for each column of a published table, read from the catalog."""
    cols = wh.spark.catalog.listColumns(f"{wh.namespace}.{name}")
    return wh.spark.createDataFrame(
        [(name, c.name, c.dataType, c.description) for c in cols],
        "table_name STRING, column_name STRING, data_type STRING, description STRING",
    )
