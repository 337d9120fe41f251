"""The filter audit against filters that are really applied one after the other."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from corpus import WORD, documents, texts
from starweave.llm.filter_audit import filter_audit, measure_texts

LABELS = "doc_id long, quality int, toxic int, part string"


def rows() -> list[tuple]:
    """The odd texts of the other tests and short ones that fail different filters, many of them copies. Ids are unique."""
    rng = random.Random(1)
    out = list(dict(texts()).items())
    for i in range(1000, 1200):
        words = [f"{'A' * rng.randrange(2)}w{rng.randrange(rng.choice([30, 9000]))}{'#' * (rng.random() < 0.003)}" for _ in range(rng.choice([150, 250]))]
        out.append((i, " ".join(words)))
    return out + [(i + 5000, t) for i, t in rng.sample(out[-200:], 60)] + [(900, None), (901, "")]


def test_every_order_equals_filters_applied_in_turn(spark):
    table = rows()
    labels = [(i, (i or 0) % 2, int((i or 0) % 5 == 0)) for i, _ in table if (i or 0) % 3]
    docs = documents(spark, table).repartition(4)
    order = lambda i: (i is None, i or 0)
    first: dict[str, int | None] = {}
    for i, t in sorted(table, key=lambda r: order(r[0])):
        first.setdefault(t or "", i)
    marks = {i: (q, x) for i, q, x in labels}
    failing: dict[str, list] = {}
    for i, t in table:
        t, w = t or "", WORD.findall(t or "")
        tests = {"A": len(w) < 200, "B": 100 * len(set(w)) < 50 * len(w), "C": 100 * len(re.findall("[A-Z]", t)) > 2 * len(t)}
        tests |= {"D": bool(re.search(r"[#$%&*|]", t)), "E": first[t] != i}
        failing.setdefault(f"site{(i or 0) % 3}" if i != 7 else "", []).append(({k for k, v in tests.items() if v}, *marks.get(i, (0, 0))))
    want = {}
    for part, mine in failing.items():
        total, steps = Counter(), {}
        for letters in map("".join, permutations("ABCDE")):
            left = mine
            for step, f in enumerate(letters, 1):
                gone, left = [d for d in left if f in d[0]], [d for d in left if f not in d[0]]
                total[f] += len(gone)
                redundant, alone = sum(f in d[0] for d in mine) - len(gone), sum(d[0] == {f} for d in mine)
                steps[letters, step] = f, len(left), len(gone), redundant, alone, sum(d[1] for d in gone), sum(d[2] for d in gone)
        want |= {(part, *at): (*counts, total[f]) for at, (f, *counts) in steps.items()}
    got = filter_audit(docs, spark.createDataFrame([(*r, "own") for r in labels], LABELS)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == want and len(got) == len(want) == 600 * len(failing)


def test_measures_equal_regular_expressions(spark):
    table = [*texts(), (70, "Ä#b b\tB"), (71, "x"), (72, " y"), (73, "z ")]
    want = Counter()
    for i, t in table:
        t, w = t or "", WORD.findall(t or "")
        want[i, len(w), len(set(w)), len(re.findall("[A-Z]", t)), len(re.findall(r"[#$%&*|]", t)), len(t)] += 1
    got = measure_texts(documents(spark, table).select("doc_id", "text")).collect()
    assert Counter((r.doc_id, r.n_words, r.n_distinct, r.n_capitals, r.n_symbols, r.n_chars) for r in got) == want


def test_no_documents_and_no_labels(spark):
    none = spark.createDataFrame([], LABELS)
    assert filter_audit(documents(spark, []), none).count() == 0
    assert filter_audit(documents(spark, [(1, "x"), (1, "x")]), none).filter("filter_order = 'EDCBA' and step = 1").first()["kept"] == 1
