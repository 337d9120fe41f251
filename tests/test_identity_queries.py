"""Chain walking, identity clusters and the nightly build on the real extracts, against brute force."""

from __future__ import annotations

from collections import defaultdict

import pytest

from starweave.plans import contacts, star
from starweave.plans.reference_sql import REFERENCE_SQL
from starweave_testing import duck, source_dir


def _norm(x):
    return None if x is None else x.rstrip(" ").upper()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_full_chain_resolution(spark, scale):
    rows = duck(scale).sql("SELECT contact_key, duplicate_of FROM person_contact").fetchall()
    keys = {_norm(k) for k, _ in rows}
    ptr = {}
    for k, p in rows:
        p = _norm(p)
        ptr.setdefault(_norm(k), None if not p or p not in keys else p)
    want = {}
    for start in ptr:
        seen, x = [start], start
        while ptr[x] is not None and ptr[x] not in seen:
            x = ptr[x]
            seen.append(x)
        if ptr[x] is None:
            want[start] = (x, len(seen) - 1, False)
        else:
            c, cyc = ptr[x], []
            while c not in cyc:
                cyc.append(c)
                c = ptr[c]
            want[start] = (min(cyc), len(seen) - 1, True)
    got = contacts.redirect_chain_full_resolution_job(spark, source_dir(scale)).collect()
    assert len(got) == len(rows)
    assert {r.contact_key: (r.terminal_key, r.depth, r.in_cycle) for r in got} == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_identity_components(spark, scale):
    con = duck(scale)
    a = [(_norm(k), _norm(p)) for k, p in con.sql("SELECT contact_key, duplicate_of FROM person_contact").fetchall()]
    b = con.sql("SELECT contact_no, master_id, xref FROM member_contact").fetchall()
    m = [r[0] for r in con.sql("SELECT master_id FROM master_person").fetchall()]
    a_keys = {k for k, _ in a}
    nodes = {f"D{k}": "A" for k, _ in a}
    nodes.update({f"M{x}": "M" for x in m if x is not None})
    nodes.update({f"M{x}": "M" for _, x, _ in b if x is not None})
    nodes.update({f"C{c}": "B" for c, _, _ in b})
    adj = defaultdict(set)
    for k, p in a:
        if p and p in a_keys:
            adj[f"D{k}"].add(f"D{p}")
            adj[f"D{p}"].add(f"D{k}")
    for c, mid, x in b:
        if mid is not None:
            adj[f"C{c}"].add(f"M{mid}")
            adj[f"M{mid}"].add(f"C{c}")
        if _norm(x) in a_keys:
            adj[f"C{c}"].add(f"D{_norm(x)}")
            adj[f"D{_norm(x)}"].add(f"C{c}")
    want, done = {}, set()
    for n in nodes:
        if n in done:
            continue
        comp, stack = [], [n]
        done.add(n)
        while stack:
            x = stack.pop()
            comp.append(x)
            for y in adj[x]:
                if y not in done:
                    done.add(y)
                    stack.append(y)
        label = min(comp, key=lambda s: s.encode())
        want.update({x: label for x in comp})
    got = contacts.identity_components_job(spark, source_dir(scale)).collect()
    assert {r.node: (r.kind, r.component) for r in got} == {n: (nodes[n], want[n]) for n in nodes}


def test_nightly_build_counts_and_audit(spark):
    from starweave.sinks.load_log import AUDIT_TABLE
    from starweave.sinks.warehouse import Warehouse
    from starweave.sources.tables import Sources

    wh = Warehouse.fresh(spark, "star_test")
    results = star.build_star(spark, Sources(spark, source_dir("sf0.01")), wh)
    con = duck("sf0.01")
    conflicts = con.sql(f"SELECT count(*) FROM ({REFERENCE_SQL['golden_contact_conflicts']})").fetchall()[0][0]
    for r in results:
        if r.table == "dim_contact" and conflicts:
            # Conflicting golden rows reject the golden load; nothing is written.
            assert (r.status, r.rows_written, wh.exists("dim_contact")) == ("Failure", 0, False)
        elif r.table in REFERENCE_SQL:
            assert r.status == "Success", r.error
            assert r.rows_written == con.sql(f"SELECT count(*) FROM ({REFERENCE_SQL[r.table]})").fetchall()[0][0]
    audit = wh.read(AUDIT_TABLE).collect()
    assert sorted(a.job for a in audit) == sorted(star.BUILD_ORDER)
    assert all((a.status == "Success") == (a.exc_type is None) for a in audit)
    assert all(a.records_written == 0 and "more than once" in a.exc_msg for a in audit if a.status == "Failure")
    # A rerun gives the same statuses and counts.
    again = star.build_star(spark, Sources(spark, source_dir("sf0.01")), wh)
    assert [(r.table, r.status, r.rows_written) for r in again] == [(r.table, r.status, r.rows_written) for r in results]
    assert wh.read(AUDIT_TABLE).count() == 2 * len(star.BUILD_ORDER)
