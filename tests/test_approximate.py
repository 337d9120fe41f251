"""Approximate queries against exact brute-force answers computed in DuckDB."""

from __future__ import annotations

import math

import pytest

from starweave_testing import duck, source_dir
from starweave.plans import reports
from starweave.plans.reference_sql import FACT_SALES_CTE, _with


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_persons_within_five_percent(spark, scale):
    got = {(r.location, r.month): r.persons_estimate for r in reports.approx_distinct_signin_persons_monthly_job(spark, source_dir(scale)).collect()}
    exact = dict(
        ((loc, m), n)
        for loc, m, n in duck(scale).sql(
            """SELECT upper(rtrim(sm.location)), CAST(date_trunc('month', s."at") AS DATE), count(DISTINCT s.person_id)
               FROM sign_in s JOIN site_master sm ON sm.unit_id = s.unit_id WHERE s.person_id IS NOT NULL GROUP BY ALL"""
        ).fetchall()
    )
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n <= 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_by_rank(spark, scale):
    rows = reports.approx_amount_quantiles_by_business_line_job(spark, source_dir(scale)).collect()
    con = duck(scale)
    for r in rows:
        amounts = sorted(
            a for (a,) in con.sql(_with(FACT_SALES_CTE) + f"SELECT amount FROM fact WHERE amount IS NOT NULL AND business_line_key = {r.business_line_key}").fetchall()
        )
        n = len(amounts)
        assert r.lines == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, a in enumerate(amounts) if a == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_sites(spark, scale):
    got = {r.location: r.events_estimate for r in reports.approx_heavy_sites_job(spark, source_dir(scale)).collect()}
    counts = dict(
        duck(scale).sql(
            "SELECT upper(rtrim(location)), count(DISTINCT usage_id) FROM usage_event WHERE location IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    total = sum(counts.values())
    for loc, n in counts.items():
        if n >= 0.01 * total:
            assert loc in got
        if n < 0.009 * total:
            assert loc not in got
    for loc, est in got.items():
        assert abs(est - counts[loc]) <= 0.001 * total
    assert max(counts, key=counts.get) in got
