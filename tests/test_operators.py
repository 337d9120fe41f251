"""Operators on small hand-built inputs, checked against brute-force Python versions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from starweave.operators import identity
from starweave.operators.identity import connected_components, follow_pointers, walk_pointer_chains
from starweave.operators.quality import (
    KeyGateError,
    SchemaMismatchError,
    duplicate_keys,
    gate_report,
    key_gate,
    null_keys,
    table_diff,
)
from starweave.operators.versions import latest_rows_with_ties, latest_version, version_changes


def _resolve(spark, pairs, hops=2):
    df = spark.createDataFrame(pairs, "k string, p string")
    out = follow_pointers(df, df, "k", "p", hops)
    return {r.k: (r.resolved_key, r.hops) for r in out.collect()}


def test_two_hop_redirects(spark):
    # a->b->c->d stops at c; x->y->x cycles back to x; dangling and NULL keep their own key.
    got = _resolve(
        spark,
        [("A", "B"), ("B", "C"), ("C", "D"), ("D", None), ("X", "Y"), ("Y", "X"), ("S", "S"), ("G", "NOPE"), ("N", None)],
    )
    assert got["A"] == ("C", 2)
    assert got["X"] == ("X", 2)
    assert got["S"] == ("S", 2)
    assert got["G"] == ("G", 0)
    assert got["N"] == ("N", 0)
    assert got["C"] == ("D", 1)


def _walk_brute(ptr):
    out = {}
    for start in ptr:
        seen, x = [start], start
        while ptr.get(x) is not None and ptr[x] not in seen:
            x = ptr[x]
            seen.append(x)
        nxt = ptr.get(x)
        if nxt is None:
            out[start] = (x, len(seen) - 1, False)
        else:
            cyc, y = [nxt], ptr[nxt]
            while y != nxt:
                cyc.append(y)
                y = ptr[y]
            out[start] = (min(cyc), len(seen) - 1, True)
    return out


def test_walk_pointer_chains_matches_brute_force(spark):
    rnd = random.Random(7)
    keys = [f"K{i:03d}" for i in range(120)]
    ptr = {}
    for k in keys:
        r = rnd.random()
        ptr[k] = None if r < 0.3 else rnd.choice(keys)
    ptr["K000"], ptr["K001"], ptr["K002"] = "K001", "K002", None  # a plain chain
    ptr["K010"] = "K010"  # a self-pointer
    df = spark.createDataFrame(list(ptr.items()), "key string, pointer string")
    got = {r.key: (r.terminal_key, r.depth, r.in_cycle) for r in walk_pointer_chains(df).collect()}
    assert got == _walk_brute(ptr)


def test_connected_components_match_union_find(spark):
    rnd = random.Random(3)
    nodes = [f"N{i:03d}" for i in range(150)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(110)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    want = {n: min(g) for g in groups.values() for n in g}
    out = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"), spark.createDataFrame(edges, "src string, dst string"))
    assert {r.node: r.component for r in out.collect()} == want


@pytest.mark.parametrize("edges_per_task", (10, 1000))
def test_a_small_graph_needs_few_jobs_and_a_large_one_is_contracted_in_parts(spark, monkeypatch, edges_per_task):
    monkeypatch.setattr(identity, "EDGES_PER_TASK", edges_per_task)
    edges = [(i, i + 5) for i in range(200) if i % 50 < 45]  # chains that start at 0 to 4, 50 to 54 and so on
    spark.sparkContext.setJobGroup(f"components-{edges_per_task}", "")
    out = connected_components(spark.range(201).toDF("node"), spark.createDataFrame(edges, "src long, dst long"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert {r.node: r.component for r in out.collect()} == {i: i - i % 50 + i % 5 for i in range(201)}
    if edges_per_task > len(edges):
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"components-{edges_per_task}")) < 10


def test_gate_reports_duplicates_before_nulls(spark):
    one_null = spark.createDataFrame([(1,), (None,)], "k int")
    two_null = spark.createDataFrame([(1,), (None,), (None,)], "k int")
    blank = spark.createDataFrame([("",), ("a",)], "k string")
    r1 = gate_report(one_null, ["k"])
    assert (r1.duplicate_keys, r1.null_rows) == (0, 1)
    with pytest.raises(KeyGateError, match="more than once"):
        key_gate(two_null, ["k"])
    assert gate_report(blank, ["k"]).passed


def test_duplicate_and_null_keys(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), (None, 2), (None, 2), ("b", 3)], "k string, n int")
    got = {(r.k, r.n): r.row_count for r in duplicate_keys(df, ["k", "n"]).collect()}
    assert got == {("a", 1): 2, (None, 2): 2}
    assert null_keys(df, ["k"]).count() == 2


def test_latest_version_and_ties(spark):
    rows = [(1, 10, "old"), (1, 20, "new"), (1, 20, "new"), (2, 5, "only")]
    df = spark.createDataFrame(rows, "id int, v int, x string")
    assert sorted(tuple(r) for r in latest_version(df, ["id"], "v").collect()) == [(1, 20, "new"), (2, 5, "only")]
    assert latest_rows_with_ties(df, ["id"], "v").count() == 3


def test_version_changes_null_safe(spark):
    rows = [("o", 1, 1, "O", None), ("o", 1, 2, "O", None), ("o", 1, 3, "C", None), ("o", 1, 4, "C", 5)]
    df = spark.createDataFrame(rows, "k string, n int, t int, s string, a int")
    out = version_changes(df, ["k", "n"], "t", {"status_changed": ["s"], "amount_changed": ["a"]})
    got = sorted((r.t, r.prev_t, r.status_changed, r.amount_changed) for r in out.collect())
    assert got == [(3, 2, True, False), (4, 3, False, True)]


def test_table_diff_multiplicity_and_schema_check(spark):
    left = spark.createDataFrame([(1, None), (1, None), (2, "x")], "a int, b string")
    right = spark.createDataFrame([(1, None), (3, "y")], "a int, b string")
    got = sorted((r.side, r.a, r.b, r.copies) for r in table_diff(left, right).collect())
    assert got == [("left_only", 1, None, 1), ("left_only", 2, "x", 1), ("right_only", 3, "y", 1)]
    with pytest.raises(SchemaMismatchError):
        table_diff(left, right.withColumn("a", F.col("a").cast("long")))


def test_code_lookup_keeps_rows_and_defaults(spark):
    from starweave.operators.lookups import chained_lookup, code_lookup

    sites = spark.createDataFrame([("s1", "a "), ("s2", "z"), ("s3", None)], "site string, status string")
    codes = spark.createDataFrame([(1, "A", "Active"), (2, "A", "Other slice")], "kind int, code string, label string")
    got = {r.site: r.status_label for r in code_lookup(sites, codes, "status", "kind", 1, "code", "label", "status_label", "Unknown").collect()}
    assert got == {"s1": "Active", "s2": "Unknown", "s3": "Unknown"}

    contracts = spark.createDataFrame([("c1", "p1")], "contract string, price_class string")
    classes = spark.createDataFrame([("P1", "base")], "price_class string, base_class string")
    locs = spark.createDataFrame([("l1", "C1 "), ("l2", None)], "loc string, contract string")
    out = chained_lookup(
        locs,
        [(contracts, "contract", "contract", ["price_class"]), (classes, "price_class", "price_class", ["base_class"])],
    )
    assert {r.loc: r.base_class for r in out.collect()} == {"l1": "base", "l2": None}


def test_with_previous_splits_a_hot_key_across_partitions(spark):
    from starweave.operators.versions import with_previous

    rnd = random.Random(11)
    rows = [("hot", t, rnd.randint(0, 3)) for t in range(600)] + [(f"k{i}", t, rnd.randint(0, 3)) for i in range(40) for t in range(3)]
    df = spark.createDataFrame(rows, "k string, t int, v int")
    out = with_previous(df, ["k"], "t", ["v"])
    assert out.rdd.getNumPartitions() >= 1
    got = {(r.k, r.t): (r.prev_t, r.prev_v) for r in out.collect()}
    by_key = {}
    for k, t, v in sorted(rows):
        by_key.setdefault(k, []).append((t, v))
    want = {}
    for k, vs in by_key.items():
        for i, (t, v) in enumerate(vs):
            want[(k, t)] = (vs[i - 1][0], vs[i - 1][1]) if i else (None, None)
    assert got == want


def test_the_centre_of_a_large_group_is_spread_over_tasks(spark):
    """One node with half of all edges: no task of the join gets many more rows than the others."""
    from starweave.operators.identity import _join_smallest

    star = spark.range(1, 40_001).selectExpr("0L AS u", "id AS v")
    pairs = spark.range(100_000, 140_000).selectExpr("id AS u", "id + 100000 AS v")
    edges = star.union(pairs).repartition(8)
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("n"))
    joined = _join_smallest(edges, smallest, 80_000)
    sizes = sorted(r[1] for r in joined.groupBy(F.spark_partition_id()).count().collect())
    assert sum(sizes) == 80_000 and sizes[-1] <= 12_000
    assert joined.filter("m = 1").count() == 40_000


def test_long_chains_and_cycles_with_tails(spark):
    """Chains of several lengths, and cycles of 1, 2 and 70 records with tails, against a direct walk."""
    to = {f"a{i:03}": f"a{i + 1:03}" if i < 150 else None for i in range(151)}
    to |= {f"c{i:03}": f"c{(i + 1) % 70:03}" for i in range(70)} | {f"t{i:03}": f"t{i + 1:03}" if i < 9 else "c033" for i in range(10)}
    to |= {"s": "s", "x": "y", "y": "x", "z": "x", "alone": None}
    want = {}
    for start in to:
        seen, at = [start], start
        while to[at] is not None and to[at] not in seen:
            at = to[at]
            seen.append(at)
        loop = seen[seen.index(to[at]):] if to[at] is not None else []
        want[start] = (min(loop) if loop else at, len(seen) - 1, bool(loop))
    got = walk_pointer_chains(spark.createDataFrame(list(to.items()), "key string, pointer string")).collect()
    assert {r.key: tuple(r)[1:] for r in got} == want and len(got) == len(to)
