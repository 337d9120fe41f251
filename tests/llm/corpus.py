"""Small document tables, made up for the tests, and brute-force versions of what the operators compute."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, token_ids string, _id long"


def sentence(rng: random.Random, n: int, words: int = 3000) -> str:
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def texts() -> list[tuple[int | None, str | None]]:
    """Copies, near copies, shared passages and lines, and odd rows: no text, no id, white space, repeated rows, one very long text."""
    rng = random.Random(5)
    base = [sentence(rng, 120) for _ in range(12)]
    passage, line = sentence(rng, 60), "This line stands under every page of the site"
    out: list[tuple[int | None, str | None]] = [(i, t) for i, t in enumerate(base)]
    out += [(20, base[0]), (21, base[0].upper()), (22, base[1] + " tail"), (23, base[1].replace(base[1].split()[60], "changed"))]
    out += [(30 + i, f"{sentence(rng, 40)} {passage} {sentence(rng, 30)}") for i in range(4)]
    out += [(40 + i, f"{sentence(rng, 20)}\n{' ' * i}{line}\t\n{sentence(rng, 9)}") for i in range(5)]
    out += [(50, None), (51, ""), (52, " \n\t \n"), (53, "one"), (54, "One \x1c two　é"), (None, "no id " + base[2]), (None, None), (55, "a " * 400)]
    out += [(60, sentence(rng, 20_000)), (61, base[3]), (61, base[3]), (62, "ends <|endoftext|> here\r\n\n  and  there'll be 12,5%")]
    return out


def documents(spark, rows=None):
    """The texts with the other columns of documents and some whose names the operators use themselves."""
    full = [(i, t, None, f"site{(i or 0) % 3}" if i != 7 else None, len(t or ""), "own", "own", 1) for i, t in (texts() if rows is None else rows)]
    return spark.createDataFrame(full, SCHEMA)


def lowered(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def groups(rows, width: int, percent: int = 80) -> dict[tuple, int | None]:
    """Smallest id of each row's group of near-duplicates, by comparing all pairs."""
    sets = []
    for _, t in rows:
        w = lowered(t)
        sets.append({tuple(w[i : i + width]) for i in range(len(w) - width + 1)} if len(w) >= width else {tuple(w)} if w else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                label = [label[j] if x == label[i] else x for x in label]
    ids = defaultdict(list)
    for k, (i, _) in zip(label, rows):
        ids[k].append(i)
    return {(i, t): min((x for x in ids[k] if x is not None), default=None) for k, (i, t) in zip(label, rows)}


def repeated_spans(rows, n: int) -> Counter:
    """Words of each document that lie in runs of ``n`` words which another document has too."""
    held = defaultdict(set)
    for i, t in set(rows):
        w = lowered(t)
        for k in range(len(w) - n + 1):
            held[tuple(w[k : k + n])].add((i, t))
    out = Counter()
    for i, t in set(rows):
        w = lowered(t)
        covered = {k + j for k in range(len(w) - n + 1) if len(held[tuple(w[k : k + n])]) > 1 for j in range(n)}
        if covered:
            out[i] += len(covered)
    return out


WORD = re.compile(r"[^\x20\x09-\x0D]+")
