"""Reference SQL (DuckDB dialect) stating what each query returns, used as a test oracle.

Each statement runs over the raw extract tables registered as views under
their own names. The statements share common table expressions for the
dimensions and facts, so each query's SQL reads as one self-contained text.
N(x) is written ``upper(rtrim(x))``; ``||`` is used because DuckDB's
``concat`` skips NULLs.
"""

from __future__ import annotations

from starweave.plans.star import REFERENCES

_N = "upper(rtrim({}))"


def _n(col: str) -> str:
    return _N.format(col)


_PLAUSIBLE = "CASE WHEN {c} BETWEEN TIMESTAMP '1985-01-01 00:00:00' AND TIMESTAMP '2026-12-31 23:59:59' THEN {c} END"

DIM_CONTACT_A_CTE = f"""
pc AS (SELECT *, {_n('contact_key')} AS k,
              CASE WHEN {_n('duplicate_of')} <> '' THEN {_n('duplicate_of')} END AS p
       FROM person_contact),
dim_a AS (
  SELECT a.k AS contact_key,
         'D' || coalesce(r2.k, r1.k, a.k) AS stitched_id,
         {_n('a.base_location')} AS base_location, a.first_name, a.last_name, a.job_code, a.person_id,
         a.status, a.job_bucket, a.created,
         CASE WHEN len(list_filter(a.emails, lambda e: e.kind = 'CE' AND e.location = '')) > 0
              THEN list_filter(a.emails, lambda e: e.kind = 'CE' AND e.location = '')[1].address
              ELSE '' END AS email
  FROM pc a
  LEFT JOIN pc r1 ON r1.k = a.p
  LEFT JOIN pc r2 ON r2.k = r1.p
  WHERE a.status IS NOT NULL)"""

DIM_CONTACT_B_CTE = f"""
dim_b AS (
  SELECT m.contact_no, {_n('m.provider')} AS provider, {_n('m.location_no')} AS location_no, {_n('m.xref')} AS xref,
         coalesce(ms.first_name, m.first_name) AS first_name,
         coalesce(ms.last_name, m.last_name) AS last_name,
         coalesce(ms.email, m.email) AS email,
         coalesce('M' || CAST(m.master_id AS VARCHAR), 'C' || CAST(m.contact_no AS VARCHAR)) AS group_id,
         coalesce(da.stitched_id, 'M' || CAST(m.master_id AS VARCHAR), 'C' || CAST(m.contact_no AS VARCHAR)) AS stitched_id
  FROM member_contact m
  LEFT JOIN master_person ms ON ms.master_id = m.master_id
  LEFT JOIN dim_a da ON da.contact_key = {_n('m.xref')})"""

GOLDEN_CTE = """
golden AS (
  SELECT DISTINCT stitched_id, first_name, last_name, email FROM (
    SELECT stitched_id, first_name, last_name, email FROM dim_a WHERE 'D' || contact_key = stitched_id
    UNION ALL
    SELECT stitched_id, first_name, last_name, email FROM dim_b WHERE group_id = stitched_id))"""

DIM_LOCATION_A_CTE = f"""
dim_la AS (
  SELECT {_n('location')} AS location, {_n('location')} AS stitched_id, name, address, phone,
         CASE profit_code WHEN 'A' THEN 'Active' WHEN 'B' THEN 'Hold' WHEN 'C' THEN 'Closed' ELSE 'Unknown' END AS profit_status,
         corp_price_class, coalesce(corp_base_class, '{{N/A}}') AS corp_base_class,
         {_n('group_contract')} AS group_contract,
         coalesce(group_price_class, '{{N/A}}') AS group_price_class,
         coalesce(group_base_class, '{{N/A}}') AS group_base_class,
         capacity, {_PLAUSIBLE.format(c='created')} AS created, unit_id
  FROM site_master
  WHERE is_current AND {_n('location')} <> '')"""

DIM_LOCATION_B_CTE = f"""
fx AS (SELECT *, CASE WHEN {_n('xref')} <> '' THEN {_n('xref')} END AS x FROM facility),
dim_lb AS (
  SELECT f.facility_key, {_n('f.provider')} AS provider, {_n('f.location_no')} AS location_no, f.x AS xref,
         f.name, f.address,
         CASE WHEN regexp_full_match(trim(f.level), '[+-]?[0-9]+') THEN TRY_CAST(trim(f.level) AS INTEGER) END AS level,
         f.capacity, {_PLAUSIBLE.format(c='f.created')} AS created,
         CASE WHEN s.location IS NOT NULL THEN f.x
              ELSE {_n('f.provider')} || '.' || {_n('f.location_no')} END AS stitched_id
  FROM fx f LEFT JOIN (SELECT DISTINCT location FROM dim_la) s ON s.location = f.x)"""

FACT_SALES_CTE = f"""
cur AS (SELECT * FROM sales_line QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) = 1),
live AS (
  SELECT * FROM cur
  WHERE status <> 'I' AND credit_flag = 'N' AND {_n('channel')} NOT IN ('A', 'C', 'M')
    AND business_unit <> 4 AND order_date > DATE '2019-01-01'),
star AS (
  SELECT l.*, right(pcat.catalog_no, 5) AS short5
  FROM live l JOIN product_catalog pcat ON pcat.product_key = l.product_key
  WHERE {_n('l.location')} IN (SELECT {_n('location')} FROM site_master WHERE is_current)
    AND {_n('l.contact_key')} IN (SELECT {_n('contact_key')} FROM person_contact WHERE status IS NOT NULL)),
paths AS (
  SELECT {_n('c.contract')} AS pcontract, c.category_id, p.short_no, p.net_price,
         c.valid_from AS cvf, c.valid_to AS cvt, p.valid_from AS pvf, p.valid_to AS pvt
  FROM contract_category c JOIN category_product p ON p.category_id = c.category_id
  WHERE {_n('c.rep')} IS NOT NULL AND {_n('c.rep')} NOT IN ('', 'TRA') AND c.purpose IS NOT NULL
    AND p.net_price IS NOT NULL),
fact AS (
  SELECT s.line_id, s.order_date, s.ordered_at, {_n('s.location')} AS location, {_n('s.contact_key')} AS contact_key,
         s.business_line_key, {_n('s.channel')} AS channel, s.product_key, {_n('s.order_no')} AS order_no,
         {_n('s.contract')} AS contract, coalesce(s.qty, s.raw_qty) AS qty, s.unit_price,
         coalesce(s.amount, CAST(s.raw_qty * s.raw_price AS DECIMAL(18,4))) AS amount, s.uom,
         EXISTS (SELECT 1 FROM paths x
                 WHERE x.pcontract = {_n('s.contract')} AND x.short_no = s.short5
                   AND s.ordered_at >= x.cvf AND s.ordered_at >= x.pvf
                   AND s.ordered_at < x.cvt AND s.ordered_at < x.pvt) AS contracted,
         false AS cancelled
  FROM star s)"""

FACT_PURCHASE_CTE = f"""
pcur AS (SELECT * FROM purchase_line
         QUALIFY row_number() OVER (PARTITION BY original_order_no, line_no ORDER BY changed_at DESC) = 1),
pfact AS (
  SELECT {_n('c.original_order_no')} AS original_order_no, c.line_no, {_n('c.order_no')} AS order_no, c.order_date,
         c.facility_key, {_n('f.provider')} AS provider, {_n('f.location_no')} AS location_no, c.contact_no,
         NOT (coalesce(c.line_status IN ('O', 'I'), false) AND coalesce(c.order_status IN ('F', 'O', 'P'), false)) AS cancelled,
         c.qty, c.unit_price, c.amount, {_n('c.uom')} AS uom, c.supplier_product_no,
         CASE WHEN rtrim(c.description) <> '' THEN c.description ELSE c.product_description END AS description,
         {_n('c.supplier_code')} AS supplier_code, c.supplier_name,
         {_n('c.parent_supplier_code')} AS parent_supplier_code, c.parent_supplier_name
  FROM pcur c JOIN facility f ON f.facility_key = c.facility_key
  WHERE c.order_date > DATE '2019-01-01' AND c.contact_no IN (SELECT contact_no FROM member_contact))"""

LOGIN_CTE = f"""
s1 AS (SELECT DISTINCT ON (sign_in_id) * FROM sign_in),
login AS (
  SELECT {_n('sm.location')} AS location, {_n('pc2.contact_key')} AS contact_key, CAST(s1.at AS DATE) AS day,
         count(*) AS logins
  FROM s1 JOIN person_contact pc2 ON pc2.person_id = s1.person_id JOIN site_master sm ON sm.unit_id = s1.unit_id
  WHERE s1.at > TIMESTAMP '2019-01-01 00:00:00' AND pc2.status IS NOT NULL AND sm.is_current
  GROUP BY ALL)"""

ACTIVITY_CTE = f"""
u1 AS (SELECT DISTINCT ON (usage_id) * FROM usage_event),
activity AS (
  SELECT {_n('location')} AS location, CAST(used_at AS DATE) AS day,
         count(*) FILTER (WHERE activity = 'Login') AS logins,
         count(*) FILTER (WHERE activity = 'VitalsSubmission') AS vitals
  FROM u1 WHERE location IS NOT NULL GROUP BY ALL)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip("\n") for c in ctes) + "\n"


_SALES_COLUMNS = (
    "line_id, order_date, ordered_at, loaded_at, status, credit_flag, channel, channel_name, channel_group, "
    "channel_subgroup, business_unit, business_line_key, business_line_code, business_line_name, line_group_code, "
    "line_group_name, location, contact_key, product_key, order_no, contract, qty, unit_price, amount, raw_qty, "
    "raw_price, uom, note"
)
_PURCHASE_COLUMNS = (
    "order_no, original_order_no, line_no, order_date, changed_at, line_status, order_status, facility_key, contact_no, "
    "qty, unit_price, amount, uom, supplier_product_no, description, product_description, supplier_code, supplier_name, "
    "parent_supplier_code, parent_supplier_name"
)

SALES_LINE_LATEST_PER_LINE_SQL = f"""
SELECT {_SALES_COLUMNS} FROM sales_line
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) = 1"""

PURCHASE_LINE_LATEST_PER_KEY_SQL = f"""
SELECT {_PURCHASE_COLUMNS} FROM purchase_line
QUALIFY row_number() OVER (PARTITION BY original_order_no, line_no ORDER BY changed_at DESC) = 1"""

LOGIN_DAILY_SQL = _with(LOGIN_CTE) + "SELECT location, contact_key, day, logins FROM login"
ACTIVITY_DAILY_SQL = _with(ACTIVITY_CTE) + "SELECT location, day, logins, vitals FROM activity"

REFERENCE_SQL: dict[str, str] = {
    "dim_contact_a": _with(DIM_CONTACT_A_CTE) + "SELECT * FROM dim_a",
    "dim_contact_b": _with(DIM_CONTACT_A_CTE, DIM_CONTACT_B_CTE) + "SELECT * FROM dim_b",
    "dim_contact": _with(DIM_CONTACT_A_CTE, DIM_CONTACT_B_CTE, GOLDEN_CTE) + "SELECT * FROM golden",
    "published_table_catalog_read": _with(DIM_CONTACT_A_CTE) + "SELECT * FROM dim_a",
    "golden_contact_conflicts": _with(DIM_CONTACT_A_CTE, DIM_CONTACT_B_CTE, GOLDEN_CTE)
    + """SELECT stitched_id, count(*) AS golden_rows, count(DISTINCT email) AS distinct_emails
FROM golden GROUP BY stitched_id HAVING count(*) >= 2""",
    "contacts_without_golden_row": _with(DIM_CONTACT_A_CTE, DIM_CONTACT_B_CTE, GOLDEN_CTE)
    + "SELECT contact_key, stitched_id FROM dim_a WHERE stitched_id NOT IN (SELECT stitched_id FROM golden)",
    "contact_stitch_coverage": _with(DIM_CONTACT_A_CTE, DIM_CONTACT_B_CTE)
    + """SELECT CASE left(stitched_id, 1) WHEN 'D' THEN 'A' WHEN 'M' THEN 'M' WHEN 'C' THEN 'C' END AS basis,
       count(*) AS contacts, count(DISTINCT stitched_id) AS distinct_ids
FROM dim_b GROUP BY 1""",
    "contact_redirect_resolution": _with(DIM_CONTACT_A_CTE)
    + """SELECT a.k AS contact_key, coalesce(r2.k, r1.k, a.k) AS resolved_key,
       CAST(CASE WHEN r2.k IS NOT NULL THEN 2 WHEN r1.k IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS hops
FROM pc a LEFT JOIN pc r1 ON r1.k = a.p LEFT JOIN pc r2 ON r2.k = r1.p""",
    "contact_email_directory": f"""
WITH e AS (
  SELECT {_n('contact_key')} AS contact_key, unnest(emails) AS em FROM person_contact),
c AS (
  SELECT contact_key, lower(regexp_replace(em.address, '^\\s+|\\s+$', '', 'g')) AS address_clean,
         em.kind AS kind, (em.kind = 'CE' AND em.location = '') AS w
  FROM e)
SELECT contact_key, address_clean, list_sort(list_distinct(list(kind) FILTER (WHERE kind IS NOT NULL))) AS kinds,
       coalesce(bool_or(coalesce(w, false)), false) AS is_work
FROM c WHERE address_clean IS NOT NULL AND address_clean <> ''
GROUP BY contact_key, address_clean""",
    "dim_location_a": _with(DIM_LOCATION_A_CTE) + "SELECT * FROM dim_la",
    "dim_location_b": _with(DIM_LOCATION_A_CTE, DIM_LOCATION_B_CTE) + "SELECT * FROM dim_lb",
    "dim_location": _with(DIM_LOCATION_A_CTE, DIM_LOCATION_B_CTE)
    + """SELECT stitched_id, name, address, phone, 'A' AS source_system FROM dim_la
UNION ALL
SELECT stitched_id, name, address, CAST(NULL AS VARCHAR), 'B' FROM dim_lb
WHERE xref IS NULL OR xref NOT IN (SELECT location FROM dim_la)""",
    "location_stitch_coverage": _with(DIM_LOCATION_A_CTE)
    + f"""SELECT xref_state, count(*) AS facilities, count(DISTINCT sid) AS stitched_ids FROM (
  SELECT CASE WHEN f.xref IS NULL OR {_n('f.xref')} = '' THEN 'none'
              WHEN s.location IS NOT NULL THEN 'linked' ELSE 'dangling' END AS xref_state,
         CASE WHEN s.location IS NOT NULL THEN s.location
              ELSE {_n('f.provider')} || '.' || {_n('f.location_no')} END AS sid
  FROM facility f LEFT JOIN (SELECT DISTINCT location FROM dim_la) s
    ON s.location = CASE WHEN {_n('f.xref')} <> '' THEN {_n('f.xref')} END)
GROUP BY xref_state""",
    "site_quality_report": """
SELECT issue, CAST(n AS BIGINT) AS rows FROM (
  SELECT 'blank_code' AS issue, count(*) FILTER (WHERE rtrim(location) = '') AS n FROM site_master
  UNION ALL SELECT 'not_current', count(*) FILTER (WHERE NOT is_current) FROM site_master
  UNION ALL SELECT 'unknown_profit', count(*) FILTER (WHERE profit_code IS NULL OR profit_code NOT IN ('A', 'B', 'C')) FROM site_master
  UNION ALL SELECT 'implausible_created', count(*) FILTER (WHERE created IS NOT NULL AND (created < TIMESTAMP '1985-01-01 00:00:00'
                                                           OR created > TIMESTAMP '2026-12-31 23:59:59')) FROM site_master
  UNION ALL SELECT 'missing_created', count(*) FILTER (WHERE created IS NULL) FROM site_master)""",
    "dim_channel": f"""
SELECT DISTINCT {_n('channel')} AS channel, channel_name, channel_group, channel_subgroup FROM sales_line
WHERE channel IS NOT NULL AND {_n('channel')} NOT IN ('A', 'C', 'M', 'O')""",
    "dim_business_line": """
SELECT DISTINCT business_line_key, business_line_code, business_line_name, line_group_code, line_group_name FROM sales_line""",
    "dim_product": f"""
SELECT product_key, catalog_no, segment, program, {_n('subgroup_code')} AS subgroup_code,
       {_n('supplier_code')} AS supplier_code, description FROM product_catalog""",
    "fact_sales_line": _with(FACT_SALES_CTE) + "SELECT * FROM fact",
    "sales_line_contract_matches": f"""
WITH cur AS (SELECT * FROM sales_line QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) = 1),
p AS (
  SELECT c.contract, c.category_id, p.short_no, p.net_price, c.valid_from AS cvf, c.valid_to AS cvt,
         p.valid_from AS pvf, p.valid_to AS pvt
  FROM contract_category c JOIN category_product p ON p.category_id = c.category_id
  WHERE {_n('c.rep')} IS NOT NULL AND {_n('c.rep')} NOT IN ('', 'TRA') AND c.purpose IS NOT NULL AND p.net_price IS NOT NULL)
SELECT l.line_id, l.ordered_at, p.category_id, p.short_no, p.net_price, p.cvf AS contract_valid_from,
       p.pvf AS product_valid_from
FROM cur l JOIN product_catalog pcat ON pcat.product_key = l.product_key
JOIN p ON {_n('p.contract')} = {_n('l.contract')} AND p.short_no = right(pcat.catalog_no, 5)
WHERE l.ordered_at >= p.cvf AND l.ordered_at >= p.pvf AND l.ordered_at < p.cvt AND l.ordered_at < p.pvt""",
    "orphan_sales_lines": f"""
WITH cur AS (SELECT * FROM sales_line QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) = 1),
live AS (
  SELECT * FROM cur
  WHERE status <> 'I' AND credit_flag = 'N' AND {_n('channel')} NOT IN ('A', 'C', 'M')
    AND business_unit <> 4 AND order_date > DATE '2019-01-01'),
r AS (
  SELECT line_id, {_n('location')} AS location, {_n('contact_key')} AS contact_key, product_key,
    CASE WHEN product_key NOT IN (SELECT product_key FROM product_catalog) THEN 'product'
         WHEN {_n('location')} NOT IN (SELECT {_n('location')} FROM site_master WHERE is_current) THEN 'location'
         WHEN contact_key IS NULL
           OR {_n('contact_key')} NOT IN (SELECT {_n('contact_key')} FROM person_contact WHERE status IS NOT NULL)
           THEN 'contact' END AS reason
  FROM live)
SELECT line_id, reason, location, contact_key, product_key FROM r WHERE reason IS NOT NULL""",
    "fact_purchase_line": _with(FACT_PURCHASE_CTE) + "SELECT * FROM pfact",
    "fact_login_daily": LOGIN_DAILY_SQL,
    "signin_stream_daily_counts": LOGIN_DAILY_SQL,
    "fact_activity_daily": ACTIVITY_DAILY_SQL,
    "usage_stream_activity_daily": ACTIVITY_DAILY_SQL,
    "location_sales_monthly": _with(FACT_SALES_CTE)
    + """SELECT location, CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS lines,
       CAST(sum(amount) AS DECIMAL(38,4)) AS amount_sum, count(*) FILTER (WHERE contracted) AS contracted_lines
FROM fact GROUP BY ALL""",
    "contracted_share_monthly": _with(FACT_SALES_CTE)
    + """SELECT business_line_key, month, total_amount, contracted_amount,
       CASE WHEN total_amount <> 0 THEN CAST(contracted_amount AS DOUBLE) / CAST(total_amount AS DOUBLE) END AS share
FROM (SELECT business_line_key, CAST(date_trunc('month', order_date) AS DATE) AS month,
             CAST(sum(amount) AS DECIMAL(38,4)) AS total_amount,
             CAST(coalesce(sum(amount) FILTER (WHERE contracted), 0) AS DECIMAL(38,4)) AS contracted_amount
      FROM fact GROUP BY ALL)""",
    "contract_coverage_by_contract": _with(FACT_SALES_CTE)
    + """SELECT contract, count(*) AS lines, count(*) FILTER (WHERE contracted) AS contracted_lines,
       CAST(coalesce(sum(amount) FILTER (WHERE contracted), 0) AS DECIMAL(38,4)) AS contracted_amount,
       min(order_date) AS first_order, max(order_date) AS last_order
FROM fact WHERE contract IS NOT NULL GROUP BY contract""",
    "channel_gap_report": _with(FACT_SALES_CTE)
    + f"""SELECT channel, count(*) AS lines, CAST(sum(amount) AS DECIMAL(38,4)) AS amount_sum
FROM fact WHERE channel NOT IN (
  SELECT DISTINCT {_n('channel')} FROM sales_line WHERE channel IS NOT NULL AND {_n('channel')} NOT IN ('A', 'C', 'M', 'O'))
GROUP BY channel""",
    "top_products_by_location": _with(FACT_SALES_CTE)
    + """SELECT location, CAST(rank AS INTEGER) AS rank, product_key, amount_sum FROM (
  SELECT location, product_key, amount_sum,
         row_number() OVER (PARTITION BY location ORDER BY amount_sum DESC, product_key ASC) AS rank
  FROM (SELECT location, product_key, CAST(sum(amount) AS DECIMAL(38,4)) AS amount_sum FROM fact GROUP BY ALL)
  WHERE amount_sum IS NOT NULL)
WHERE rank <= 5""",
    "late_arrival_report": """
WITH r AS (SELECT DISTINCT ON (line_id, loaded_at) line_id, loaded_at, ordered_at FROM sales_line),
l AS (SELECT CAST(loaded_at AS DATE) AS load_date,
             CAST(floor(date_diff('microsecond', ordered_at, loaded_at) / 1000000.0) AS BIGINT) AS lag FROM r)
SELECT load_date, count(*) AS rows, count(*) FILTER (WHERE lag > 172800) AS late_rows, max(lag) AS max_lag_seconds
FROM l GROUP BY load_date""",
    "supplier_purchase_monthly": _with(FACT_PURCHASE_CTE)
    + """SELECT coalesce(parent_supplier_code, supplier_code) AS supplier_group,
       CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS lines,
       count(*) FILTER (WHERE cancelled) AS cancelled_lines,
       CAST(coalesce(sum(amount) FILTER (WHERE NOT cancelled), 0) AS DECIMAL(38,4)) AS live_amount
FROM pfact GROUP BY ALL""",
    "stitched_location_purchases_yearly": _with(DIM_LOCATION_A_CTE, DIM_LOCATION_B_CTE, FACT_PURCHASE_CTE)
    + """SELECT b.stitched_id, CAST(year(f.order_date) AS INTEGER) AS year,
       count(*) FILTER (WHERE NOT f.cancelled) AS lines,
       CAST(coalesce(sum(f.amount) FILTER (WHERE NOT f.cancelled), 0) AS DECIMAL(38,4)) AS live_amount,
       count(DISTINCT f.facility_key) AS facilities
FROM pfact f JOIN dim_lb b ON b.facility_key = f.facility_key GROUP BY ALL""",
    "stitched_contact_purchases_yearly": _with(DIM_CONTACT_A_CTE, DIM_CONTACT_B_CTE, FACT_PURCHASE_CTE)
    + """SELECT b.stitched_id, CAST(year(f.order_date) AS INTEGER) AS year,
       count(*) FILTER (WHERE NOT f.cancelled) AS live_lines,
       CAST(coalesce(sum(f.amount) FILTER (WHERE NOT f.cancelled), 0) AS DECIMAL(38,4)) AS live_amount,
       count(*) FILTER (WHERE f.cancelled) AS cancelled_lines,
       count(DISTINCT f.facility_key) AS facilities
FROM pfact f JOIN dim_b b ON b.contact_no = f.contact_no GROUP BY ALL""",
    "contact_login_monthly": _with(DIM_CONTACT_A_CTE, LOGIN_CTE)
    + """SELECT a.stitched_id, CAST(date_trunc('month', l.day) AS DATE) AS month, CAST(sum(l.logins) AS BIGINT) AS logins,
       count(DISTINCT l.day) AS active_days, count(DISTINCT l.location) AS locations
FROM login l JOIN dim_a a ON a.contact_key = l.contact_key GROUP BY ALL""",
    "location_engagement_daily": _with(LOGIN_CTE, ACTIVITY_CTE)
    + """SELECT coalesce(s.location, a.location) AS location, coalesce(s.day, a.day) AS day,
       CAST(coalesce(s.n, 0) AS BIGINT) AS sign_ins, CAST(coalesce(a.logins, 0) AS BIGINT) AS app_logins,
       CAST(coalesce(a.vitals, 0) AS BIGINT) AS vitals
FROM (SELECT location, day, sum(logins) AS n FROM login GROUP BY ALL) s
FULL JOIN activity a ON a.location = s.location AND a.day = s.day""",
    "sales_line_latest_version": f"""
SELECT {_SALES_COLUMNS} FROM sales_line
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY line_id)""",
    "sales_line_snapshot_as_of": f"""
SELECT {_SALES_COLUMNS} FROM sales_line WHERE loaded_at < TIMESTAMP '2025-01-01 00:00:00'
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) = 1""",
    "sales_line_upsert": SALES_LINE_LATEST_PER_LINE_SQL,
    "sales_line_stream_upsert": SALES_LINE_LATEST_PER_LINE_SQL,
    "purchase_line_stream_latest": PURCHASE_LINE_LATEST_PER_KEY_SQL,
    "purchase_line_upsert_bootstrap": f"""
SELECT {_PURCHASE_COLUMNS} FROM purchase_line WHERE changed_at < TIMESTAMP '2022-01-01 00:00:00'
QUALIFY row_number() OVER (PARTITION BY original_order_no, line_no ORDER BY changed_at DESC) = 1""",
    "upsert_load_metrics": """
WITH pairs AS (SELECT DISTINCT line_id, CAST(loaded_at AS DATE) AS d FROM sales_line),
firsts AS (SELECT line_id, min(d) AS f FROM pairs GROUP BY line_id),
per AS (SELECT p.d AS load_date, count(*) AS batch_rows, count(*) FILTER (WHERE p.d = f.f) AS inserted
        FROM pairs p JOIN firsts f USING (line_id) GROUP BY p.d)
SELECT load_date, batch_rows, inserted, batch_rows - inserted AS updated,
       CAST(sum(inserted) OVER (ORDER BY load_date) AS BIGINT) AS total_after
FROM per""",
    "table_diff": """
WITH l AS (SELECT line_id, order_date, status, qty, amount FROM sales_line WHERE loaded_at < TIMESTAMP '2024-01-01 00:00:00'
           QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) = 1),
r AS (SELECT line_id, order_date, status, qty, amount FROM sales_line WHERE loaded_at < TIMESTAMP '2025-01-01 00:00:00'
      QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) = 1),
t AS (SELECT *, 1 AS s FROM l UNION ALL SELECT *, -1 AS s FROM r),
g AS (SELECT line_id, order_date, status, qty, amount, sum(s) AS net FROM t GROUP BY ALL)
SELECT CASE WHEN net > 0 THEN 'left_only' ELSE 'right_only' END AS side, line_id, order_date, status, qty, amount,
       CAST(abs(net) AS BIGINT) AS copies
FROM g WHERE net <> 0""",
    "purchase_version_changes": """
WITH v AS (SELECT DISTINCT ON (original_order_no, line_no, changed_at) original_order_no, line_no, changed_at,
                  line_status, order_status, amount FROM purchase_line),
w AS (SELECT *, lag(changed_at) OVER k AS prev_changed_at, lag(line_status) OVER k AS pls,
             lag(order_status) OVER k AS pos, lag(amount) OVER k AS pam
      FROM v WINDOW k AS (PARTITION BY original_order_no, line_no ORDER BY changed_at))
SELECT original_order_no, line_no, changed_at, prev_changed_at,
       (line_status IS DISTINCT FROM pls OR order_status IS DISTINCT FROM pos) AS status_changed,
       (amount IS DISTINCT FROM pam) AS amount_changed
FROM w WHERE prev_changed_at IS NOT NULL
  AND (line_status IS DISTINCT FROM pls OR order_status IS DISTINCT FROM pos OR amount IS DISTINCT FROM pam)""",
    "sales_line_resend_changes": """
WITH v AS (SELECT DISTINCT ON (line_id, loaded_at) line_id, loaded_at, status, qty, amount FROM sales_line),
w AS (SELECT *, lag(loaded_at) OVER k AS prev_loaded_at, lag(status) OVER k AS ps, lag(qty) OVER k AS pq,
             lag(amount) OVER k AS pa
      FROM v WINDOW k AS (PARTITION BY line_id ORDER BY loaded_at))
SELECT line_id, loaded_at, prev_loaded_at, status IS DISTINCT FROM ps AS status_changed,
       qty IS DISTINCT FROM pq AS qty_changed, amount IS DISTINCT FROM pa AS amount_changed
FROM w WHERE prev_loaded_at IS NOT NULL
  AND (status IS DISTINCT FROM ps OR qty IS DISTINCT FROM pq OR amount IS DISTINCT FROM pa)""",
    "duplicate_keys": """
SELECT original_order_no, line_no, count(*) AS row_count FROM purchase_line
GROUP BY original_order_no, line_no HAVING count(*) > 1""",
    "null_keys": "SELECT * FROM member_contact WHERE xref IS NULL OR email IS NULL OR master_id IS NULL",
    "offending_rows_preview": """
SELECT line_id, loaded_at, ordered_at, status, location, amount FROM sales_line
WHERE line_id IN (SELECT line_id FROM sales_line GROUP BY line_id HAVING count(*) > 1)
ORDER BY line_id, loaded_at LIMIT 100""",
    "sales_line_key_gate": """
WITH k AS (SELECT line_id, count(*) AS n FROM sales_line GROUP BY line_id)
SELECT 'duplicate' AS check_name, 1 AS position, count(*) FILTER (WHERE n > 1) AS offending,
       count(*) FILTER (WHERE n > 1) > 0 AS failed FROM k
UNION ALL
SELECT 'null', 2, coalesce(sum(n) FILTER (WHERE line_id IS NULL), 0), coalesce(sum(n) FILTER (WHERE line_id IS NULL), 0) > 0 FROM k""",
    "signin_running_totals": """
WITH s AS (SELECT DISTINCT ON (sign_in_id) person_id, CAST("at" AS DATE) AS d FROM sign_in)
SELECT person_id, count(*) AS total, min(d) AS created_date, max(d) AS last_active FROM s
WHERE person_id IS NOT NULL AND d <= DATE '2026-06-30' GROUP BY person_id""",
    "signin_stream_running_totals": """
WITH s AS (SELECT DISTINCT ON (sign_in_id) person_id, CAST("at" AS DATE) AS d FROM sign_in)
SELECT person_id, count(*) AS total, min(d) AS created_date, max(d) AS last_active FROM s
WHERE person_id IS NOT NULL GROUP BY person_id""",
    "signin_stream_dedupe": 'SELECT DISTINCT ON (sign_in_id) sign_in_id, person_id, unit_id, "at", loaded_at FROM sign_in',
    "signin_csv_ingest": 'SELECT sign_in_id, person_id, unit_id, "at", loaded_at FROM sign_in',
    "dim_location_a_upsert": _with(DIM_LOCATION_A_CTE)
    + """SELECT * FROM dim_la
UNION ALL
SELECT 'ZZRETIRED', 'ZZRETIRED', 'Retired site', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL""",
    "full_refresh_load": f"""
SELECT product_key, catalog_no, segment, program, {_n('subgroup_code')} AS subgroup_code,
       {_n('supplier_code')} AS supplier_code, description, CAST(NULL AS VARCHAR) AS retired_note FROM product_catalog""",
}


CALENDAR_CTE = """
days AS (
  SELECT CAST(d AS DATE) AS day FROM generate_series(
    (SELECT make_date(CAST(min(year(order_date)) AS BIGINT), 1, 1) FROM sales_line),
    (SELECT make_date(CAST(max(year(order_date)) AS BIGINT), 12, 31) FROM sales_line), INTERVAL 1 DAY) t(d)),
cal0 AS (
  SELECT day, CAST(year(day) AS INTEGER) AS year, CAST(quarter(day) AS INTEGER) AS quarter, CAST(month(day) AS INTEGER) AS month,
         strftime(day, '%B') AS month_name, CAST(day(day) AS INTEGER) AS day_of_month, CAST(dayofyear(day) AS INTEGER) AS day_of_year,
         CAST(dayofweek(day) + 1 AS INTEGER) AS day_of_week, strftime(day, '%A') AS day_name,
         CAST(floor((dayofyear(day) + dayofweek(date_trunc('year', day)) + 1 - 2) / 7) + 1 AS INTEGER) AS week_of_year,
         CAST(date_trunc('month', day) AS DATE) AS month_start, CAST(date_trunc('quarter', day) AS DATE) AS quarter_start,
         CAST(date_trunc('year', day) AS DATE) AS year_start,
         CASE WHEN dayofweek(day) IN (0, 6) THEN 'Y' ELSE 'N' END AS is_weekend,
         CASE WHEN day IN (SELECT h.day FROM holiday_calendar h WHERE upper(rtrim(h.kind)) = 'HOLIDAY') THEN 'Y' ELSE 'N' END AS is_holiday,
         CASE WHEN day IN (SELECT h.day FROM holiday_calendar h WHERE upper(rtrim(h.kind)) = 'BUDGET') THEN 'Y' ELSE 'N' END AS is_budget_exception
  FROM days),
cal1 AS (SELECT *, CASE WHEN is_holiday = 'N' AND dayofweek(day) BETWEEN 1 AND 5 THEN 'Y' ELSE 'N' END AS is_business_day FROM cal0),
calendar AS (
  SELECT *,
    CAST(sum(CASE WHEN is_business_day = 'Y' THEN 1 ELSE 0 END) OVER (PARTITION BY year, month ORDER BY day) AS INTEGER) AS business_day_of_month,
    CAST(sum(CASE WHEN is_business_day = 'Y' THEN 1 ELSE 0 END) OVER (PARTITION BY year, quarter ORDER BY day) AS INTEGER) AS business_day_of_quarter,
    CAST(sum(CASE WHEN is_business_day = 'Y' THEN 1 ELSE 0 END) OVER (PARTITION BY year ORDER BY day) AS INTEGER) AS business_day_of_year,
    CASE WHEN day = min(CASE WHEN is_business_day = 'Y' THEN day END) OVER (PARTITION BY year, month) THEN 'Y' ELSE 'N' END
      AS is_first_business_day_of_month,
    CASE WHEN day = max(CASE WHEN is_business_day = 'Y' THEN day END) OVER (PARTITION BY year, month) THEN 'Y' ELSE 'N' END
      AS is_last_business_day_of_month,
    last_day(day) AS month_end,
    CASE WHEN day(day) = 1 THEN 'Y' ELSE 'N' END AS is_month_start,
    CASE WHEN day(day + 1) = 1 THEN 'Y' ELSE 'N' END AS is_month_end,
    min(CASE WHEN is_business_day = 'Y' THEN day END) OVER (PARTITION BY year, month) AS first_business_day,
    max(CASE WHEN is_business_day = 'Y' THEN day END) OVER (PARTITION BY year, month) AS last_business_day
  FROM cal1)"""

REFERENCE_SQL["site_status_sales_yearly"] = _with(FACT_SALES_CTE) + f""", code_label(kind, code, label) AS (
  SELECT kind, code, min(label) FROM (
    SELECT * FROM (VALUES ('SITE', 'A', 'Active'), ('SITE', 'B', 'Hold'), ('SITE', 'C', 'Closed')) t(kind, code, label)
    UNION ALL SELECT 'CHANNEL', channel, channel_name FROM ({REFERENCE_SQL["dim_channel"]})
    UNION ALL SELECT 'BUSINESS_LINE', CAST(business_line_key AS VARCHAR), business_line_name FROM ({REFERENCE_SQL["dim_business_line"]}))
  GROUP BY kind, code),
site AS (SELECT {_n('location')} AS location, arg_min(coalesce(profit_code, ''), location) AS code FROM site_master WHERE is_current GROUP BY 1)
SELECT CAST(year(f.order_date) AS INTEGER) AS year, coalesce(s.label, 'Unknown') AS site_status, coalesce(c.label, 'Unknown') AS channel_name,
       coalesce(b.label, 'Unknown') AS business_line_name, count(*) AS lines, CAST(coalesce(sum(f.amount), 0) AS DECIMAL(38,4)) AS amount_sum
FROM fact f LEFT JOIN site ON site.location = f.location
LEFT JOIN code_label s ON s.kind = 'SITE' AND s.code = site.code
LEFT JOIN code_label c ON c.kind = 'CHANNEL' AND c.code = f.channel
LEFT JOIN code_label b ON b.kind = 'BUSINESS_LINE' AND b.code = CAST(f.business_line_key AS VARCHAR)
GROUP BY ALL"""

REFERENCE_SQL["dim_calendar"] = _with(CALENDAR_CTE) + "SELECT * FROM calendar"

REFERENCE_SQL["business_day_sales_monthly"] = (
    _with(
        CALENDAR_CTE.replace(
            "(SELECT make_date(CAST(min(year(order_date)) AS BIGINT), 1, 1) FROM sales_line)", "DATE '2018-01-01'"
        ).replace("(SELECT make_date(CAST(max(year(order_date)) AS BIGINT), 12, 31) FROM sales_line)", "DATE '2026-12-31'"),
        FACT_SALES_CTE,
    )
    + """SELECT c.month_start AS month, CAST(count(*) FILTER (WHERE c.is_business_day = 'Y') AS INTEGER) AS business_days,
       CAST(coalesce(sum(d.amt), 0) AS DECIMAL(38,4)) AS amount_sum,
       CAST(coalesce(sum(d.amt) FILTER (WHERE c.is_business_day = 'Y'), 0) AS DECIMAL(38,4)) AS business_day_amount,
       CAST(coalesce(sum(d.amt) FILTER (WHERE c.is_business_day = 'Y'), 0) AS DOUBLE)
         / count(*) FILTER (WHERE c.is_business_day = 'Y') AS per_business_day
FROM calendar c LEFT JOIN (SELECT order_date, sum(amount) AS amt FROM fact WHERE amount IS NOT NULL GROUP BY 1) d
  ON d.order_date = c.day
GROUP BY c.month_start"""
)

REFERENCE_SQL["schema_evolution_upsert"] = f"""
WITH t AS (SELECT * EXCLUDE (uom, parent_supplier_name), 'Y' AS legacy_flag FROM purchase_line
           WHERE changed_at < TIMESTAMP '2022-01-01 00:00:00'
           QUALIFY row_number() OVER (PARTITION BY original_order_no, line_no ORDER BY changed_at DESC) = 1),
s AS (SELECT * FROM purchase_line WHERE changed_at >= TIMESTAMP '2022-01-01 00:00:00'
      QUALIFY row_number() OVER (PARTITION BY original_order_no, line_no ORDER BY changed_at DESC) = 1)
SELECT s.*, t.legacy_flag FROM s LEFT JOIN t USING (original_order_no, line_no)
UNION ALL BY NAME
SELECT t.*, CAST(NULL AS VARCHAR) AS uom, CAST(NULL AS VARCHAR) AS parent_supplier_name FROM t
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.original_order_no = t.original_order_no AND s.line_no = t.line_no)"""

REFERENCE_SQL["redirect_chain_full_resolution"] = f"""
WITH RECURSIVE pc AS (
  SELECT {_n('contact_key')} AS k, CASE WHEN {_n('duplicate_of')} <> '' THEN {_n('duplicate_of')} END AS p FROM person_contact),
g AS (SELECT k, min(CASE WHEN p IN (SELECT k FROM pc) THEN p END) AS p FROM pc GROUP BY k),
walk(start, cur, depth, path) AS (
  SELECT k, k, 0, [k] FROM g
  UNION ALL
  SELECT w.start, g.p, w.depth + 1, list_append(w.path, g.p) FROM walk w JOIN g ON g.k = w.cur
  WHERE g.p IS NOT NULL AND NOT list_contains(w.path, g.p)),
last AS (SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY start ORDER BY depth DESC) = 1),
res AS (SELECT l.start, l.depth, l.cur, l.path, g.p AS nxt FROM last l JOIN g ON g.k = l.cur)
SELECT pc.k AS contact_key,
       CASE WHEN r.nxt IS NULL THEN r.cur
            ELSE list_min(list_slice(r.path, list_position(r.path, r.nxt), len(r.path))) END AS terminal_key,
       CAST(r.depth AS INTEGER) AS depth, r.nxt IS NOT NULL AS in_cycle
FROM pc JOIN res r ON r.start = pc.k"""

REFERENCE_SQL["contract_prices_as_of"] = f"""
WITH cur AS (SELECT * FROM sales_line QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) = 1),
bought AS (
  SELECT DISTINCT {_n('l.contract')} AS contract, right(g.catalog_no, 5) AS short_no
  FROM cur l JOIN product_catalog g ON g.product_key = l.product_key)
SELECT b.contract, c.category_id, b.short_no, p.net_price,
       greatest(c.valid_from, p.valid_from) AS valid_from, least(c.valid_to, p.valid_to) AS valid_to
FROM bought b JOIN contract_category c ON {_n('c.contract')} = b.contract
JOIN category_product p ON p.category_id = c.category_id AND p.short_no = b.short_no
WHERE {_n('c.rep')} IS NOT NULL AND {_n('c.rep')} NOT IN ('', 'TRA') AND c.purpose IS NOT NULL AND p.net_price IS NOT NULL
  AND TIMESTAMP '2025-01-01 00:00:00' >= c.valid_from AND TIMESTAMP '2025-01-01 00:00:00' >= p.valid_from
  AND TIMESTAMP '2025-01-01 00:00:00' < c.valid_to AND TIMESTAMP '2025-01-01 00:00:00' < p.valid_to"""

REFERENCE_SQL["contract_overcharge_yearly"] = (
    _with(FACT_SALES_CTE)
    + f""", matches AS ({REFERENCE_SQL["sales_line_contract_matches"]}),
prices AS (SELECT line_id, min(net_price) AS price FROM matches GROUP BY line_id)
SELECT f.contract, CAST(year(f.order_date) AS INTEGER) AS year, count(*) AS lines,
       count(*) FILTER (WHERE f.unit_price > p.price) AS overcharged_lines,
       coalesce(sum(CAST(f.qty * (f.unit_price - p.price) AS DECIMAL(38,8))) FILTER (WHERE f.unit_price > p.price), 0) AS overcharge
FROM fact f LEFT JOIN prices p USING (line_id) WHERE f.contracted GROUP BY ALL"""
)

REFERENCE_SQL["home_site_sales_yearly"] = (
    _with(DIM_CONTACT_A_CTE, DIM_LOCATION_A_CTE, FACT_SALES_CTE)
    + """SELECT coalesce(h.location, '{N/A}') AS home_location, CASE WHEN h.location IS NULL THEN '{N/A}' ELSE h.name END AS home_name,
       f.location, s.name, CAST(year(f.order_date) AS INTEGER) AS year, count(*) AS lines,
       CAST(coalesce(sum(f.amount), 0) AS DECIMAL(38,4)) AS amount_sum
FROM fact f LEFT JOIN dim_a c ON c.contact_key = f.contact_key
LEFT JOIN dim_la h ON h.location = c.base_location LEFT JOIN dim_la s ON s.location = f.location GROUP BY ALL"""
)

REFERENCE_SQL["stitched_location_scorecard_yearly"] = (
    _with(DIM_LOCATION_A_CTE, DIM_LOCATION_B_CTE, FACT_SALES_CTE, FACT_PURCHASE_CTE, LOGIN_CTE, ACTIVITY_CTE)
    + """SELECT stitched_id, CAST(year(day) AS INTEGER) AS year, CAST(coalesce(sum(s), 0) AS DECIMAL(38,4)) AS sales_amount,
       CAST(coalesce(sum(p), 0) AS DECIMAL(38,4)) AS purchase_amount, CAST(coalesce(sum(i), 0) AS BIGINT) AS sign_ins,
       CAST(coalesce(sum(l), 0) AS BIGINT) AS app_logins, CAST(coalesce(sum(v), 0) AS BIGINT) AS vitals
FROM (SELECT location AS stitched_id, order_date AS day, amount AS s, NULL AS p, NULL AS i, NULL AS l, NULL AS v FROM fact
      UNION ALL SELECT b.stitched_id, f.order_date, NULL, CASE WHEN NOT f.cancelled THEN f.amount END, NULL, NULL, NULL
                FROM pfact f LEFT JOIN dim_lb b USING (facility_key)
      UNION ALL SELECT location, day, NULL, NULL, logins, NULL, NULL FROM login
      UNION ALL SELECT location, day, NULL, NULL, NULL, logins, vitals FROM activity)
GROUP BY ALL"""
)

REFERENCE_SQL["star_reference_check"] = "\nUNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE blank) AS empty_rows,
       count(*) FILTER (WHERE NOT blank AND NOT known) AS dangling_rows,
       count(DISTINCT v) FILTER (WHERE NOT blank AND NOT known) AS dangling_values
FROM (SELECT {column} AS v, coalesce(trim(CAST({column} AS VARCHAR)), '') = '' AS blank,
             {column} IN (SELECT {key} FROM ({REFERENCE_SQL[target]}) WHERE {key} IS NOT NULL) AS known
      FROM ({REFERENCE_SQL[table]}))"""
    for table, column, target, key in REFERENCES
)
