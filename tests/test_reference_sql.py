"""Each query against its reference SQL, on the sf0.01 extracts and on the odd copy (NULLs, repeats, dirty keys)."""

from __future__ import annotations

import pytest

from starweave_testing import assert_same_rows, duck, source_dir
from starweave.plans import activity, calendar, contacts, feeds, locations, orders, reports, star
from starweave.plans.reference_sql import REFERENCE_SQL
from starweave.streaming import feeds as streams

JOBS = {
    "dim_contact_a": contacts.dim_contact_a_job,
    "dim_contact_b": contacts.dim_contact_b_job,
    "dim_contact": contacts.dim_contact_job,
    "published_table_catalog_read": contacts.published_table_catalog_read_job,
    "golden_contact_conflicts": contacts.golden_contact_conflicts_job,
    "contacts_without_golden_row": contacts.contacts_without_golden_row_job,
    "contact_stitch_coverage": contacts.contact_stitch_coverage_job,
    "contact_redirect_resolution": contacts.contact_redirect_resolution_job,
    "contact_email_directory": contacts.contact_email_directory_job,
    "redirect_chain_full_resolution": contacts.redirect_chain_full_resolution_job,
    "dim_location_a": locations.dim_location_a_job,
    "dim_location_b": locations.dim_location_b_job,
    "dim_location": locations.dim_location_job,
    "location_stitch_coverage": locations.location_stitch_coverage_job,
    "site_quality_report": locations.site_quality_report_job,
    "dim_channel": orders.dim_channel_job,
    "dim_business_line": orders.dim_business_line_job,
    "dim_product": orders.dim_product_job,
    "fact_sales_line": orders.fact_sales_line_job,
    "sales_line_contract_matches": orders.sales_line_contract_matches_job,
    "orphan_sales_lines": orders.orphan_sales_lines_job,
    "contract_prices_as_of": orders.contract_prices_as_of_job,
    "fact_purchase_line": orders.fact_purchase_line_job,
    "fact_login_daily": activity.fact_login_daily_job,
    "fact_activity_daily": activity.fact_activity_daily_job,
    "signin_running_totals": activity.signin_running_totals_job,
    "location_sales_monthly": reports.location_sales_monthly_job,
    "business_day_sales_monthly": reports.business_day_sales_monthly_job,
    "dim_calendar": calendar.dim_calendar_job,
    "contracted_share_monthly": reports.contracted_share_monthly_job,
    "site_status_sales_yearly": reports.site_status_sales_yearly_job,
    "contract_coverage_by_contract": reports.contract_coverage_by_contract_job,
    "contract_overcharge_yearly": reports.contract_overcharge_yearly_job,
    "home_site_sales_yearly": reports.home_site_sales_yearly_job,
    "stitched_location_scorecard_yearly": reports.stitched_location_scorecard_yearly_job,
    "channel_gap_report": reports.channel_gap_report_job,
    "top_products_by_location": reports.top_products_by_location_job,
    "late_arrival_report": reports.late_arrival_report_job,
    "supplier_purchase_monthly": reports.supplier_purchase_monthly_job,
    "stitched_location_purchases_yearly": reports.stitched_location_purchases_yearly_job,
    "stitched_contact_purchases_yearly": reports.stitched_contact_purchases_yearly_job,
    "contact_login_monthly": reports.contact_login_monthly_job,
    "location_engagement_daily": reports.location_engagement_daily_job,
    "sales_line_latest_version": feeds.sales_line_latest_version_job,
    "sales_line_snapshot_as_of": feeds.sales_line_snapshot_as_of_job,
    "sales_line_upsert": feeds.sales_line_upsert_job,
    "upsert_load_metrics": feeds.upsert_load_metrics_job,
    "purchase_line_upsert_bootstrap": feeds.purchase_line_upsert_bootstrap_job,
    "table_diff": feeds.table_diff_job,
    "purchase_version_changes": feeds.purchase_version_changes_job,
    "sales_line_resend_changes": feeds.sales_line_resend_changes_job,
    "duplicate_keys": feeds.duplicate_keys_job,
    "null_keys": feeds.null_keys_job,
    "offending_rows_preview": feeds.offending_rows_preview_job,
    "sales_line_key_gate": feeds.sales_line_key_gate_job,
    "star_reference_check": star.star_reference_check_job,
    "sales_line_stream_upsert": streams.sales_line_stream_upsert_job,
    "purchase_line_stream_latest": streams.purchase_line_stream_latest_job,
    "signin_stream_dedupe": streams.signin_stream_dedupe_job,
    "signin_stream_daily_counts": streams.signin_stream_daily_counts_job,
    "usage_stream_activity_daily": streams.usage_stream_activity_daily_job,
    "signin_stream_running_totals": streams.signin_stream_running_totals_job,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, name, scale):
    df = JOBS[name](spark, source_dir(scale))
    assert_same_rows(df, duck(scale), REFERENCE_SQL[name])
