"""Rearranged texts against a direct version, and the way back to the originals."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from corpus import documents, sentence, texts
from starweave.llm import fill_in_middle

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def rearranged(doc_id, text: str | None) -> tuple:
    text = text or ""
    units, digest = UNIT.findall(text), sha(f"42:{'' if doc_id is None else doc_id}")
    n, h = len(units), [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    if h[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def rows() -> list[tuple]:
    """Odd texts, texts with markers or parts of them (made up), short ones and one of several pieces."""
    rng = random.Random(2)
    out = [*texts(), *((i, f"{' ' * (i % 3)}{sentence(rng, i % 7)}<{'é' * (i % 2)}\n") for i in range(200, 320))]
    return out + [(i, f"a {m} b <") for i, m in enumerate(("<P>", "<S>", "<M>", "P>", "<"), 400)] + [(i, sentence(rng, 2500)) for i in range(500, 512)]


@pytest.mark.parametrize("piece_units", (3, 1000))
def test_outputs_and_restored_texts(spark, monkeypatch, piece_units):
    monkeypatch.setattr(fill_in_middle, "PIECE_UNITS", piece_units)
    table = rows()
    pieces = fill_in_middle.fill_in_middle(documents(spark, table).repartition(5)).cache()
    want = Counter((i, *rearranged(i, t)[:4], sha(rearranged(i, t)[4]), sha(t or "")) for i, t in table)
    assert Counter(tuple(r) for r in fill_in_middle.checked_outputs(pieces).collect()) == want
    got = {(r.doc_id, r.form, r.text) for r in fill_in_middle.output_texts(pieces).collect()}
    assert got == {(i, rearranged(i, t)[1], rearranged(i, t)[4]) for i, t in table}
    assert {f for _, f, _ in got} == {"plain", "spm", "psm"}


def test_no_documents(spark):
    pieces = fill_in_middle.fill_in_middle(documents(spark, []))
    assert fill_in_middle.checked_outputs(pieces).count() == fill_in_middle.output_texts(pieces).count() == 0
