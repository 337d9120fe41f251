"""Laws checked on generated inputs: upsert idempotence, diff multiplicities, redirect targets exist."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starweave.operators.identity import follow_pointers
from starweave.operators.quality import table_diff
from starweave.sinks.warehouse import merge_upsert

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.integers(min_value=0, max_value=12)
vals = st.one_of(st.none(), st.integers(min_value=0, max_value=3))


def _unique(rows):
    seen, out = set(), []
    for k, v in rows:
        if k not in seen:
            seen.add(k)
            out.append((k, v))
    return out


@SETTINGS
@given(st.lists(st.tuples(keys, vals), max_size=15), st.lists(st.tuples(keys, vals), max_size=15))
def test_upsert_is_idempotent_and_loses_no_key(spark, target_rows, source_rows):
    schema = "k int, v int"
    target = spark.createDataFrame(_unique(target_rows), schema)
    source = spark.createDataFrame(_unique(source_rows), schema)
    once = merge_upsert(target, source, ["k"]).drop("_in_target", "_in_source")
    twice = merge_upsert(once, source, ["k"]).drop("_in_target", "_in_source")
    got = {r.k: r.v for r in once.collect()}
    want = dict(_unique(target_rows))
    want.update(dict(_unique(source_rows)))
    assert got == want
    assert Counter(tuple(r) for r in twice.collect()) == Counter(tuple(r) for r in once.collect())


@SETTINGS
@given(st.lists(st.tuples(keys, vals), max_size=15), st.lists(st.tuples(keys, vals), max_size=15))
def test_diff_counts_are_multiset_differences(spark, left_rows, right_rows):
    schema = "k int, v int"
    diff = table_diff(spark.createDataFrame(left_rows, schema), spark.createDataFrame(right_rows, schema))
    got = {(r.side, r.k, r.v): r.copies for r in diff.collect()}
    lc, rc = Counter(left_rows), Counter(right_rows)
    want = {("left_only", *t): n for t, n in (lc - rc).items()}
    want.update({("right_only", *t): n for t, n in (rc - lc).items()})
    assert got == want


@SETTINGS
@given(st.dictionaries(st.sampled_from("ABCDEFGH"), st.one_of(st.none(), st.sampled_from("ABCDEFGHXY")), min_size=1))
def test_redirects_land_on_existing_records(spark, pointers):
    df = spark.createDataFrame(list(pointers.items()), "k string, p string")
    out = follow_pointers(df, df, "k", "p", 2).collect()
    assert len(out) == len(pointers)
    for r in out:
        assert r.resolved_key in pointers
        assert (r.hops == 0) == (r.resolved_key == r.k and (pointers[r.k] is None or pointers[r.k] not in pointers))


@SETTINGS
@given(st.lists(st.tuples(keys, st.integers(min_value=0, max_value=4), vals), max_size=20))
def test_latest_version_matches_brute_force(spark, rows):
    from starweave.operators.versions import latest_rows_with_ties, latest_version

    df = spark.createDataFrame(rows, "k int, t int, v int")
    top = {}
    for k, t, _ in rows:
        top[k] = max(top.get(k, t), t)
    ties = Counter(r for r in rows if r[1] == top[r[0]])
    assert Counter(tuple(r) for r in latest_rows_with_ties(df, ["k"], "t").collect()) == ties
    got = {r.k: (r.t, r.v) for r in latest_version(df, ["k"], "t").collect()}
    assert set(got) == set(top)
    for k, (t, v) in got.items():
        assert t == top[k] and (k, t, v) in ties


@SETTINGS
@given(st.lists(st.one_of(st.none(), keys), max_size=20))
def test_gate_counts_match_brute_force(spark, values):
    from starweave.operators.quality import gate_report

    df = spark.createDataFrame([(v,) for v in values], "k int")
    report = gate_report(df, ["k"])
    counts = Counter(values)
    assert report.duplicate_keys == sum(1 for n in counts.values() if n > 1)
    assert report.null_rows == counts.get(None, 0)
