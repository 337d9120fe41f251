"""Each corpus operator against brute force on small tables, odd rows included."""

from __future__ import annotations

import math
import os
import random
import re
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from corpus import WORD, documents, groups, lowered, repeated_spans, sentence, texts
from starweave.llm import (
    decontamination, encoding, language_model, license_scan, line_dedup, near_duplicates, quality_rules, repeated_passages, token_counts,
)
from starweave.llm.words import minimisers, words_of

ROWS = texts()


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return documents(spark, [])


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_word_hashes_follow_the_words():
    column = pa.array([t for _, t in ROWS] + ["x" * 200_000 + " y"])
    words = words_of(column)
    want = [w for t in column.to_pylist() for w in lowered(t)]
    assert [words.text(i).lower() for i in range(len(words.hashes))] == want
    assert len(set(words.hashes.tolist())) == len(set(want)) and len(dict(zip(want, words.hashes.tolist()))) == len(set(want))


def test_minimisers_leave_no_window_out():
    values = np.random.default_rng(1).integers(0, 1 << 60, 500, dtype=np.uint64)
    got = minimisers(values, 9)
    assert got.tolist() == sorted({i + int(np.argmin(values[i : i + 9])) for i in range(492)})
    assert minimisers(values[:4], 9).tolist() == [int(np.argmin(values[:4]))] and not len(minimisers(values[:0], 9))


def test_token_counts_and_ids_equal_the_library(docs, empty, tokenizer):
    want = Counter((i, t, len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in ROWS)
    assert Counter((r.doc_id, r.text, r.n_tokens) for r in token_counts.token_counts(docs).collect()) == want
    for r in encoding.decode(encoding.encode(docs)).collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids
        assert list(struct.unpack(f"<{len(ids)}I", r.token_ids)) == ids
        assert r.decoded == (r.text or "") and r.n_words == "own"
    assert encoding.decode(encoding.encode(empty)).count() == token_counts.token_counts(empty).count() == 0


def test_common_lines_go_but_for_the_last_document(docs, empty):
    key = lambda x: x.strip(" \t\n\x0b\x0c\r").encode().lower().decode()
    held = defaultdict(set)
    for i, t in ROWS:
        for x in (t or "").split("\n"):
            if i is not None and len(key(x)) >= 20:
                held[key(x)].add(i)
    want = Counter()
    for i, t in ROWS:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(held[key(x)]) < 3 or i == max(held[key(x)])]
        want[i, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    assert Counter((r.doc_id, r.n_lines, r.n_dropped, r.kept_text) for r in line_dedup.drop_common_lines(docs).collect()) == want
    assert sum(n for _, _, n, _ in want) == 6 and line_dedup.drop_common_lines(empty).count() == 0


def test_near_duplicates_equal_all_pairs(docs, empty):
    for width in (2, 5):
        want = groups(ROWS, width)
        got = near_duplicates.near_duplicate_groups(docs, width=width).collect()
        assert Counter((r.doc_id, r.component_id) for r in got) == Counter((i, want[i, t]) for i, t in ROWS)
        assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = Counter(r.doc_id for r in kept.collect())
    assert ids[0] == ids[3] == 1 and not {20, 21, 22, 23, 61} & set(ids) and {50, 51, 52, 53} <= set(ids)
    assert near_duplicates.near_duplicate_groups(empty).count() == near_duplicates.drop_near_duplicates(empty).count() == 0


def test_a_chain_of_near_duplicates_is_one_group(spark):
    # Each text shares enough with the next one, the first and the last too little.
    words = [f"v{i}" for i in range(200)]
    rows = [(9 - k, " ".join(words[6 * k : 6 * k + 120])) for k in range(10)]
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(documents(spark, rows)).collect()}
    assert got == {i: want for (i, _), want in groups(rows, 2).items()} == dict.fromkeys(range(10), 0)


def test_near_duplicates_among_texts_of_one_template(spark):
    """Pairs that are 82% alike, among hundreds of texts that are 78% alike: every pair is found and nothing else."""
    template = " ".join(f"t{i}" for i in range(79))
    rows = []
    for k in range(300):
        shared = [f"s{k}a s{k}b"] * 2
        rows += [(2 * k + side, f"{template} {shared[side]} " + " ".join(f"u{k}x{side}x{i}" for i in range(9))) for side in (0, 1)]
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(documents(spark, rows)).collect()}
    assert got == {i: i - i % 2 for i in range(600)}


def test_a_text_is_linked_with_all_its_altered_copies(spark):
    """Made-up texts: 500 copies of one text that are 83% like it and 69% like each other, so only that text connects them."""
    rng = random.Random(3)
    rows = [(0, " ".join(f"b{i}" for i in range(200)))]
    for k in range(1, 501):
        changed = set(rng.sample(range(5, 195, 3), 9))
        rows.append((k, " ".join(f"c{k}x{i}" if i in changed else f"b{i}" for i in range(200))))
    got = near_duplicates.near_duplicate_groups(documents(spark, rows)).collect()
    assert {r.doc_id: r.component_id for r in got} == dict.fromkeys(range(501), 0)


def test_shared_shingles_are_counted_as_one_by_one():
    rng = np.random.default_rng(2)
    for n, m, values in ((1, 1, 3), (5, 7, 40), (300, 200, 3000)):
        a, b = ([np.unique(np.r_[rng.integers(0, values, k), low]).astype(np.uint64) for k in rng.integers(1, 30, size)] for size, low in ((n, 0), (m, [0, 1])))
        assert near_duplicates._overlaps(a, b).tolist() == [[len(np.intersect1d(x, y)) for y in b] for x in a]


def test_quality_measures_and_verdicts(spark, docs, empty):
    def measures(t):
        w = WORD.findall(t or "")
        seen = Counter(zip(w, w[1:], w[2:]))
        again = {i + k for i in range(len(w) - 2) if seen[tuple(w[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in (t or "").split("\n") if WORD.search(x)]
        return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(again)

    got = quality_rules.judge(quality_rules.measure(docs.drop("n_words")))
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got.collect()) == Counter((i, *measures(t)) for i, t in ROWS)
    assert {r.doc_id: (r.base_failed, r.kept) for r in got.collect()}[55] == (True, False)
    assert quality_rules.judge(quality_rules.measure(empty)).count() == 0

    # Made-up hosts: most texts of the first one are full of symbols, so its doubtful text goes and the other host's stays.
    noisy, doubtful, fine = (" ".join(f"a{i}{'#' * k}" for i in range(60)) for k in (1, 0, 0))
    doubtful = " ".join(f"b{i}{'#' * (i % 6 == 0)}" for i in range(60))
    rows = [(i, noisy, "bad") for i in range(30)] + [(i + 100, fine, "good") for i in range(30)]
    rows += [(1000, doubtful, "bad"), (1001, doubtful, "good"), (1002, fine, "bad"), (1003, fine, None)]
    kept = {r.doc_id for r in quality_rules.judge(quality_rules.measure(spark.createDataFrame(rows, "doc_id long, text string, source string"))).filter("kept").collect()}
    assert kept == {*range(100, 130), 1001, 1002, 1003}


def test_repeated_passages_cover_what_documents_share(docs, empty):
    got = Counter()
    for r in repeated_passages.repeated_passages(docs).collect():
        got[r.doc_id] += r.n_words
        assert r.n_words >= 50
    assert got == repeated_spans(ROWS, 50)
    assert repeated_passages.repeated_passages(empty).count() == 0


def test_a_suffix_gives_one_row_however_many_neighbours_share_its_passage():
    # Made-up word codes: 40 documents hold the same 60 words.
    words = np.arange(60, dtype=">u2").tobytes()
    columns = [pa.array(range(40)), pa.array([9] * 40), pa.array([False] * 40), pa.array([words[18:]] * 40), pa.array([words[:18]] * 40)]
    batch = pa.RecordBatch.from_arrays(columns, ["doc", "at", "crowded", "after", "before"])
    found = [r for b in repeated_passages._matches(50)(iter([batch])) for r in b.to_pylist() if r["other"] is not None]
    assert sorted((r["doc"], r["first"], r["last"]) for r in found) == [(i, 0, 60) for i in range(40)]


def test_only_suffixes_left_open_are_given_further_runs(spark):
    # Made-up word codes: 40 documents hold the same words, and all but the first are known to match as far as they can.
    codes = np.arange(100, dtype=">u2").tobytes()
    suffixes = spark.createDataFrame([(i, 60, True, codes[100:], codes[:100]) for i in range(40)], repeated_passages._SUFFIX)
    left = spark.createDataFrame([(0, 60, 60, 60, 50, codes[100:116])], "doc long, at long, first long, last long, reach long, after binary")
    found = repeated_passages._hidden(suffixes, left, left, 50).collect()
    assert sorted((r.doc, r.first, r.last, r.other) for r in found) == [(0, i, i + 50, 39) for i in range(18, 61)]


def test_stock_phrases_hide_no_repeated_passage(spark):
    # Made-up texts: 60 share a passage that ends in a stock phrase, which 400 others hold too.
    rng = random.Random(11)
    stock = sentence(rng, 25)
    passage = f"{sentence(rng, 25)} {stock}"
    rows = [(i, f"{sentence(rng, 30)} {passage} {sentence(rng, 30)}") for i in range(60)]
    rows += [(i, f"{sentence(rng, 30)} {stock} {sentence(rng, 30)}") for i in range(100, 500)]
    # Texts 1000 and 1001 share b + c, but many share a + b with the one and many others c + d with the other.
    for k in range(12):
        a, b, c, d = (sentence(rng, n) for n in (24, 26, 26, 24))
        rows += [(1000 + 100 * k, f"{a} {b} {c} {sentence(rng, 9)}"), (1001 + 100 * k, f"{sentence(rng, 9)} {b} {c} {d}")]
        rows += [(1010 + 100 * k + i, f"{sentence(rng, 9)} {a[i:]} {b} {sentence(rng, 9)}") for i in range(20)]
        rows += [(1040 + 100 * k + i, f"{sentence(rng, 9)} {c} {d} {sentence(rng, 9)}") for i in range(20)]
    got = Counter()
    for r in repeated_passages.repeated_passages(documents(spark, rows)).collect():
        got[r.doc_id] += r.n_words
    assert got == repeated_spans(rows, 50)


def test_a_value_that_changes_in_two_ways_costs_only_its_own_windows(spark):
    question = "The farmer Anna has 5 apples in her basket and then buys 5 pears at the market. The baker gives away half of all the fruit."
    twice = question.replace("5 apples", "4 apples").replace("5 pears", "7 pears")
    opener = question.replace("The baker", "A baker")
    # The number stands for four others, so too few windows agree.
    mixed = "has 5 apples, buys 5 pears, sells 5 plums, eats 5 figs"
    torn = "has 1 apples, buys 2 pears, sells 3 plums, eats 4 figs"
    benchmark = spark.createDataFrame([(1, question), (2, mixed), (3, "Anna has 5 apples and buys 5 pears")], "item_id long, text string")
    rows = [(1, twice), (2, opener), (3, question), (4, torn), (5, mixed), (6, "Anna has 4 apples and buys 7 pears")]
    got = {(r.doc_id, r.item_id): r.verbatim for r in decontamination.benchmark_leaks(documents(spark, rows), benchmark).collect()}
    assert got == {(1, 1): False, (2, 1): False, (3, 1): True, (5, 2): True, (6, 3): False}


def test_a_misspelt_name_does_not_hide_a_question(spark):
    """Made up: a question of 54 words in which one of four places says Ann instead of Anna."""
    question = (
        "The farmer Anna has 5 baskets with fresh apples from her old garden. On Monday Anna carries 3 of these baskets to the market "
        "in the next village and sells all apples there. In the evening Anna picks 40 more apples and fills one basket again. "
        "How many baskets with apples does Anna have at home now?"
    )
    benchmark = spark.createDataFrame([(1, question)], "item_id long, text string")
    rows = [(1, question.replace("evening Anna", "evening Ann")), (2, f"Intro. {question}"), (3, question.replace("apples", "tall people"))]
    got = decontamination.benchmark_leaks(documents(spark, rows), benchmark)
    assert {r.doc_id: r.verbatim for r in got.filter("doc_id < 3").collect()} == {1: False, 2: True}


def test_licence_expressions():
    free = lambda x: (v := license_scan.evaluate(x)) and (sorted(v.labels), v.freedom)
    assert free("MIT OR GPL-3.0 AND AGPL-3.0") == (["agpl", "gpl", "mit"], 1.0)
    assert free("(MIT OR GPL-3.0) AND AGPL-3.0") == (["agpl", "gpl", "mit"], 0.2)
    assert free("GPL-2.0-only WITH Classpath-exception-2.0") == (["gpl"], 0.65)
    assert free("MIT AND (") == free("MIT, and more") == free("((MIT") == (["mit"], 1.0)
    assert free("") is None and free("OR MIT") is None and free(")") is None


def test_licence_notices(spark, docs, empty):
    rows = [(1, "x CC-BY 4.0. All rights\nreserved; all RIGHTS reserved"), (2, "/* SPDX-License-Identifier: (MIT OR Apache-2.0)\ncode */"), (3, None), (4, "ccby")]
    got = {r.doc_id: r for r in license_scan.scan_licences(documents(spark, rows)).collect()}
    assert tuple(got[1])[-8:] == (11, 3, 1, 8, "cc-by,reserved", "cc-by,reserved", [], 0.0)
    assert got[2].labels == "apache,mit" and got[2].base_labels == "" and got[2].n_base == 0 and got[2].first_word is None
    assert got[3].n_words == 0 and got[4].labels == ""
    tags = ["CC-BY-NC-4.0 OR MIT", "CC-BY-NC-4.0 OR MIT\nPublished as CC BY-ND", "GPL-2.0 text: All rights reserved"]
    rows = [(i, f"// SPDX-License-Identifier: {t}") for i, t in enumerate(tags)]
    assert [r.score for r in license_scan.scan_licences(documents(spark, rows)).orderBy("doc_id").collect()] == [1.0, 0.2, 0.0]
    assert license_scan.scan_licences(docs).count() == len(ROWS) and license_scan.scan_licences(empty).count() == 0


def test_licence_phrases_equal_a_direct_search(spark):
    """Texts put together from pieces of phrases, so that they overlap and break off, against a search word by word."""
    rng = random.Random(4)
    phrases = license_scan.BASE_PHRASES | license_scan.PHRASES
    pieces = [" ".join(p.split()[a:b]) for p in phrases for a, b in ((0, 99), (0, 2), (1, 99))] + ["All", "cc", "by", "é", "1"]
    rows = [(i, rng.choice([" ", "-", "\n", "/ "]).join(rng.choice(pieces).title() for _ in range(rng.randrange(12)))) for i in range(400)]
    want = {}
    for i, t in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))
        at = {p: [k for k in range(len(words)) if words[k : k + len(p.split())] == p.split()] for p in phrases}
        base = [k for p in license_scan.BASE_PHRASES for k in at[p]]
        labels = sorted({label for p, label in phrases.items() if at[p]})
        want[i] = (len(words), len(base), min(base, default=None), max(base, default=None), ",".join(labels))
    got = license_scan.scan_licences(documents(spark, rows)).collect()
    assert {r.doc_id: (r[r.__fields__.index("n_words")], r.n_base, r.first_word, r.last_word, r.labels) for r in got} == want


def test_language_model_scores(docs, empty):
    got = language_model.score_documents(docs, states=3, passes=2).collect()
    held = {i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in ROWS}
    counts = Counter(w for i, t in ROWS if not held[i] for w in [*lowered(t), None])
    total, kinds = sum(counts.values()), len(counts)
    want = Counter()
    for i, t in ROWS:
        words = [*lowered(t), None]
        score = sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in words)
        want[i, held[i], len(words), sum(counts[w] > 0 for w in words), total, round(score, 4)] += 1
    assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in got) == want
    assert all(r.score < 0 for r in got) and language_model.score_documents(empty).count() == 0


def test_forward_recursion_equals_the_sum_over_all_paths():
    rng = np.random.default_rng(2)
    share = lambda *n: (x := rng.random(n)) / x.sum(axis=-1, keepdims=True)
    model = language_model.Model(share(2), share(2, 2), share(2, 5).T)
    sequences = [rng.integers(0, 5, n).astype(np.uint16) for n in (4, 1, 6)]
    packed = language_model._Packed(sequences)
    starts, moves = np.zeros(2), np.zeros((2, 2))
    for s, got in zip(sequences, packed.log10_likelihoods(model)):
        paths = [[int(c) for c in np.binary_repr(k, len(s))] for k in range(2 ** len(s))]
        chance = [model.start[p[0]] * np.prod([model.move[a, b] for a, b in zip(p, p[1:])]) * np.prod([model.emit[x, a] for x, a in zip(s, p)]) for p in paths]
        assert got == pytest.approx(math.log10(sum(chance)))
        for p, c in zip(paths, np.array(chance) / sum(chance)):
            starts[p[0]] += c
            for a, b in zip(p, p[1:]):
                moves[a, b] += c
    start, move, gamma = packed.expected_counts(model)
    assert start == pytest.approx(starts, rel=1e-4) and move == pytest.approx(moves, rel=1e-4) and gamma.sum() == pytest.approx(11, rel=1e-4)


def test_latent_states_help_on_unseen_documents(spark):
    # Two made-up languages with words of their own: states that tell them apart predict new texts better.
    rng = np.random.default_rng(4)
    rows = [(i, " ".join(f"{'ab'[i % 2]}{min(rng.geometric(0.08), 60)}" for _ in range(80))) for i in range(300)]
    docs = documents(spark, rows)
    score = [sum(r.score for r in language_model.score_documents(docs, states=n).filter("held_out").collect()) for n in (1, 2)]
    assert score[1] > 0.9 * score[0]


def test_pipeline_stages_keep_the_columns(spark, docs, tmp_path):
    import corpus_pipeline

    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "unrelated question of some length about nothing at all")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for rows in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, rows, str(tmp_path)).columns == docs.columns, name
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert {"doc_id", "text", "token_ids", "n_tokens"} <= set(out.columns)
    tokens = {r.doc_id: r.n_tokens for r in out.collect()}
    assert tokens.keys() >= {1, 2, 3, 30, 31, 60} and not tokens.keys() & {22, 23, 50, 53, 55}
    assert not tokens.keys() & {0, 20} and all(tokens.values()) and tokens[21]  # three copies: the last one stays, and none is left empty
